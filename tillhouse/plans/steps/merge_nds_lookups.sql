SELECT lookup_name, member_value, bool_and(from_feed) AS is_new
FROM (
    SELECT unnest(['branch', 'city', 'product_line', 'payment']) AS lookup_name,
        unnest([branch, city, product_line, payment]) AS member_value, true AS from_feed
    FROM valid_feed
    UNION ALL SELECT 'branch', branch_name, false FROM nds_branch
    UNION ALL SELECT 'city', city_name, false FROM nds_city
    UNION ALL SELECT 'product_line', product_line_name, false FROM nds_product_line
    UNION ALL SELECT 'payment', payment_type, false FROM nds_payment
)
GROUP BY ALL
