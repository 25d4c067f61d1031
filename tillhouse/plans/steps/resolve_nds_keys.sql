SELECT file_name, line_no, invoice_id, branch_id, city_id, customer_id, product_line_id, payment_id,
    5 - list_count([branch_id, city_id, customer_id, product_line_id, payment_id])::INTEGER AS unresolved
FROM valid_feed
LEFT JOIN nds_branch ON branch = branch_name
LEFT JOIN nds_city ON city = city_name
LEFT JOIN nds_product_line ON product_line = product_line_name
LEFT JOIN nds_payment ON payment = payment_type
LEFT JOIN (
    SELECT customer_type, gender, min(customer_id) AS customer_id FROM nds_customer GROUP BY ALL
) USING (customer_type, gender)
