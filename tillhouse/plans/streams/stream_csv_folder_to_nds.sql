SELECT w.file_name, count(r.line_no) AS record_count, count(*) FILTER (r.verdict = 'valid') AS valid_count,
    count(n.line_no) AS sales_inserted, coalesce(sum(n.total), 0)::DECIMAL(20, 2) AS total_sum
FROM waiting_files w
LEFT JOIN waiting_records r USING (delivery_id)
LEFT JOIN new_in_files n USING (delivery_id, line_no)
GROUP BY ALL
