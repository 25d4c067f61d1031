SELECT *,
    7 - list_count([branch_id, city_id, customer_id, product_line_id, payment_id, date_id, time_id])::INTEGER
        AS unresolved
FROM (
    SELECT invoice_id, b.member_id AS branch_id, c.member_id AS city_id, u.member_id AS customer_id,
        l.member_id AS product_line_id, p.member_id AS payment_id, d.member_id AS date_id,
        t.member_id AS time_id
    FROM pending s
    LEFT JOIN dim_members b ON b.dim_name = 'branch' AND b.member_value = branch_name
    LEFT JOIN dim_members c ON c.dim_name = 'city' AND c.member_value = city_name
    LEFT JOIN dim_members u
        ON u.dim_name = 'customer' AND u.member_value = customer_type AND u.gender = s.gender
    LEFT JOIN dim_members l ON l.dim_name = 'product_line' AND l.member_value = product_line_name
    LEFT JOIN dim_members p ON p.dim_name = 'payment' AND p.member_value = payment_type
    LEFT JOIN dim_members d ON d.dim_name = 'date' AND d.member_value = sale_date::VARCHAR
    LEFT JOIN dim_members t ON t.dim_name = 'time' AND t.member_value = sale_time
)
