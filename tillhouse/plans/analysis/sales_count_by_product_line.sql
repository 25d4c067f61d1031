SELECT product_line, count(*) AS sale_count FROM valid_feed GROUP BY product_line
