SELECT file_name, line_no, invoice_id,
    dense_rank() OVER (ORDER BY branch) - 1 AS branch_code,
    dense_rank() OVER (ORDER BY city) - 1 AS city_code,
    dense_rank() OVER (ORDER BY customer_type) - 1 AS customer_type_code,
    dense_rank() OVER (ORDER BY gender) - 1 AS gender_code,
    dense_rank() OVER (ORDER BY product_line) - 1 AS product_line_code,
    dense_rank() OVER (ORDER BY payment) - 1 AS payment_code
FROM valid_feed
