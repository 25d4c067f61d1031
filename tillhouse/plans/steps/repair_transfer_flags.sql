SELECT *, old_flag IS DISTINCT FROM is_transferred AS changed
FROM (
    SELECT sale_id, invoice_id, is_transferred AS old_flag,
        invoice_id IN (SELECT invoice_id FROM fact_sales) AS is_transferred
    FROM nds_sales
)
