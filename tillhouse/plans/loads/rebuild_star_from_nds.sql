SELECT row_number() OVER (ORDER BY invoice_id) AS sale_id, invoice_id,
    dense_rank() OVER (ORDER BY branch_name) AS branch_id,
    dense_rank() OVER (ORDER BY city_name) AS city_id,
    dense_rank() OVER (ORDER BY customer_type, gender) AS customer_id,
    dense_rank() OVER (ORDER BY product_line_name) AS product_line_id,
    dense_rank() OVER (ORDER BY payment_type) AS payment_id,
    dense_rank() OVER (ORDER BY sale_date) AS date_id,
    dense_rank() OVER (ORDER BY sale_time) AS time_id,
    unit_price, quantity, tax_5_percent, total, cost_of_goods_sold, gross_margin_percentage,
    gross_income, rating
FROM named_sales WHERE found
