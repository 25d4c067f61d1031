SELECT file_name,
    CASE WHEN file_name = bad_file THEN 'failed' WHEN file_name > bad_file THEN 'waiting'
        ELSE 'loaded' END AS status,
    if(status = 'loaded', offered, 0) AS rows_offered,
    if(status = 'loaded', coalesce(inserted, 0), 0) AS sales_inserted,
    if(status = 'failed', first_fault, NULL) AS bad_line
FROM (
    SELECT file_name,
        count(*) FILTER (verdict = 'valid' AND NOT is_copy) AS offered,
        min(line_no) FILTER (verdict = 'faulty') AS first_fault,
        (SELECT min(file_name) FROM feed WHERE verdict = 'faulty') AS bad_file
    FROM feed GROUP BY file_name
)
LEFT JOIN (SELECT file_name, count(*) AS inserted FROM new_in_feed GROUP BY ALL) USING (file_name)
