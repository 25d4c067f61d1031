SELECT file_name, line_no, invoice_id, kept_from,
    string_agg(field_name, ',' ORDER BY place) AS changed_fields,
    (sale.total - kept.total)::DECIMAL(11, 2) AS total_change
FROM (
    SELECT v.*, coalesce(s.sale, f.sale) AS kept, if(s.sale IS NULL, 'feed', 'store') AS kept_from
    FROM valid_feed v JOIN first_in_feed f USING (invoice_id) LEFT JOIN named_sales s USING (invoice_id)
    WHERE v.sale IS DISTINCT FROM kept
), fields
WHERE (sale::MAP(VARCHAR, VARCHAR))[field_name] IS DISTINCT FROM (kept::MAP(VARCHAR, VARCHAR))[field_name]
GROUP BY ALL
