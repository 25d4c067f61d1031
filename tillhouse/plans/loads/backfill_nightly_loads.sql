WITH nights AS (SELECT landed_at::DATE AS run_date, count(*) AS rows_read FROM feed_rows GROUP BY ALL),
taken AS (
    SELECT landed_at::DATE AS run_date, invoice_id, total, true AS ingested
    FROM valid_feed ANTI JOIN nds_sales USING (invoice_id)
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY run_date, file_name, line_no) = 1
    UNION ALL
    SELECT (SELECT min(run_date) FROM nights), invoice_id, total, false FROM pending
),
per_night AS (
    SELECT run_date, rows_read,
        count(*) FILTER (ingested) AS sales_inserted,
        count(ingested) AS rows_transferred,
        count(ingested) FILTER (f.sale_id IS NULL) AS facts_inserted,
        coalesce(sum(taken.total) FILTER (f.sale_id IS NULL), 0) AS added
    FROM nights LEFT JOIN taken USING (run_date) LEFT JOIN fact_sales f USING (invoice_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (added, facts, revenue),
    (facts + sum(facts_inserted) OVER (ORDER BY run_date))::BIGINT AS fact_count,
    (revenue + sum(added) OVER (ORDER BY run_date))::DECIMAL(20, 2) AS fact_total
FROM per_night, (SELECT count(*) AS facts, coalesce(sum(total), 0) AS revenue FROM fact_sales)
