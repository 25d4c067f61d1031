WITH loaded AS (
    SELECT fetched_at::DATE AS run_date, file_name, max(delivery_id) AS delivery_id
    FROM good_deliveries WHERE loadable GROUP BY ALL
),
debuts AS (
    SELECT min(run_date) AS run_date
    FROM typed_rows JOIN loaded USING (delivery_id) WHERE verdict = 'valid'
    GROUP BY sale.invoice_id
),
nights AS (
    SELECT fetched_at::DATE AS run_date, count(*) AS request_count,
        count(*) FILTER (coalesce(http_status, 400) >= 400) AS failed_count,
        min(delivery_id) FILTER (coalesce(http_status, 400) >= 400) AS first_failed_id
    FROM feed_files GROUP BY ALL
)
SELECT *, if(failed_count > 0, 'failed', 'success') AS outcome,
    (failed_count > 0)::INTEGER AS alert_count,
    (SELECT count(*) FROM debuts WHERE debuts.run_date = nights.run_date) AS facts_inserted
FROM nights
