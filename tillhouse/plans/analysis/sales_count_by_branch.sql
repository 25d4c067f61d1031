SELECT branch, count(*) AS sale_count FROM valid_feed GROUP BY branch
