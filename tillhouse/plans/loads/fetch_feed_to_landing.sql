SELECT delivery_id, file_name,
    if(http_status < 400, 'success', 'failed') AS status,
    if(http_status < 400, strlen(coalesce(body, '')), NULL) AS byte_count,
    if(http_status < 400, coalesce(record_count, 0), NULL) AS row_count,
    delivery_id IN (SELECT max(delivery_id) FROM good_deliveries GROUP BY file_name) AS kept
FROM feed_files
LEFT JOIN (SELECT delivery_id, count(*) AS record_count FROM records GROUP BY ALL) USING (delivery_id)
