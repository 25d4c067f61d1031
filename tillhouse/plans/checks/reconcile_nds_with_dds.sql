SELECT invoice_id, 'fact_missing' AS issue, NULL::VARCHAR AS changed_fields
FROM nds_sales ANTI JOIN fact_sales USING (invoice_id) WHERE is_transferred
UNION ALL
SELECT invoice_id, 'flag_not_set', NULL
FROM nds_sales SEMI JOIN fact_sales USING (invoice_id) WHERE is_transferred IS NOT TRUE
UNION ALL
SELECT invoice_id, 'sale_missing', NULL FROM fact_sales ANTI JOIN nds_sales USING (invoice_id)
UNION ALL
SELECT invoice_id, 'values_differ', string_agg(field_name, ',' ORDER BY place)
FROM (SELECT invoice_id, sale, fact FROM named_sales JOIN named_facts fact USING (invoice_id)), fields
WHERE (sale::MAP(VARCHAR, VARCHAR))[field_name] IS DISTINCT FROM (fact::MAP(VARCHAR, VARCHAR))[field_name]
GROUP BY invoice_id
