WITH loaded AS (
    SELECT fetched_at::DATE AS run_date, file_name, max(delivery_id) AS delivery_id
    FROM good_deliveries WHERE loadable GROUP BY ALL
),
counted AS (
    SELECT delivery_id, verdict = 'valid' AND row_number() OVER (
        PARTITION BY verdict, sale.invoice_id ORDER BY run_date, file_name, line_no
    ) = 1 AS inserted
    FROM typed_rows JOIN loaded USING (delivery_id, file_name)
)
SELECT loaded.*, file_name[:-5] || '_tar.csv' AS archive_name,
    count(inserted) AS record_count, count(*) FILTER (inserted) AS sales_inserted
FROM loaded LEFT JOIN counted USING (delivery_id)
GROUP BY ALL
