SELECT dim_name, member_value, gender, bool_and(from_sale) AS is_new
FROM (
    SELECT unnest(['branch', 'city', 'customer', 'product_line', 'payment']) AS dim_name,
        unnest([branch_name, city_name, customer_type, product_line_name, payment_type]) AS member_value,
        unnest([NULL, NULL, gender, NULL, NULL]) AS gender, true AS from_sale
    FROM pending
    UNION ALL
    SELECT dim_name, member_value, gender, false FROM dim_members WHERE dim_name NOT IN ('date', 'time')
)
GROUP BY ALL
