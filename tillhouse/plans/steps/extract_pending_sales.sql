SELECT sale_id, invoice_id, branch_id, city_id, customer_id, product_line_id, payment_id,
    unit_price, quantity, tax_5_percent, total, cost_of_goods_sold, gross_margin_percentage,
    gross_income, rating, sale_date, sale_time, is_transferred,
    branch_name, city_name, customer_type, gender, product_line_name, payment_type
FROM pending
