SELECT invoice_id,
    (coalesce(f.total, p.total) IS NOT NULL)::BIGINT AS fact_count,
    coalesce(f.total, p.total) AS fact_total,
    if(p.sale_id IS NULL, s.is_transferred, true) AS is_transferred
FROM nds_sales s FULL JOIN fact_sales f USING (invoice_id) LEFT JOIN pending p USING (invoice_id)
