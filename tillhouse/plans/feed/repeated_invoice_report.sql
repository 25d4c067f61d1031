SELECT invoice_id, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
    count(DISTINCT sale) AS version_count,
    min(file_name) AS first_file, first(line_no ORDER BY file_name, line_no) AS first_line
FROM valid_feed GROUP BY invoice_id HAVING count(*) > 1
