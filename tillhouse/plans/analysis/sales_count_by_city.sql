SELECT city, count(*) AS sale_count FROM valid_feed GROUP BY city
