SELECT name AS field_name, value AS category, count(*) AS sale_count, max(landed_at) AS last_landed_at
FROM (UNPIVOT valid_feed ON branch, city, product_line) GROUP BY ALL
