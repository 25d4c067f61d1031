SELECT file_name,
    count(*) AS rows_read,
    count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
    count(*) FILTER (fate = 'copy') AS copy_rows,
    count(*) FILTER (fate = 'faulty') AS faulty_rows,
    count(*) FILTER (fate = 'stored') AS stored_rows,
    count(*) FILTER (fate = 'repeated') AS repeated_rows,
    count(*) FILTER (fate = 'inserted') AS inserted_rows,
    stored_rows + repeated_rows + inserted_rows AS rows_offered
FROM (
    SELECT file_name, CASE
        WHEN is_copy THEN 'copy'
        WHEN verdict <> 'valid' THEN verdict
        WHEN sale.invoice_id IN (SELECT invoice_id FROM nds_sales) THEN 'stored'
        WHEN row_number() OVER (PARTITION BY verdict, sale.invoice_id ORDER BY file_name, line_no) > 1
            THEN 'repeated'
        ELSE 'inserted' END AS fate
    FROM feed
)
GROUP BY file_name
