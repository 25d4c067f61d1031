WITH parents(table_name, column_name, key) AS (
    SELECT 'nds_sales', 'branch_id', branch_id FROM nds_branch
    UNION ALL SELECT 'nds_sales', 'city_id', city_id FROM nds_city
    UNION ALL SELECT 'nds_sales', 'customer_id', customer_id FROM nds_customer
    UNION ALL SELECT 'nds_sales', 'product_line_id', product_line_id FROM nds_product_line
    UNION ALL SELECT 'nds_sales', 'payment_id', payment_id FROM nds_payment
    UNION ALL SELECT 'fact_sales', dim_name || '_id', member_id FROM dim_members
    UNION ALL SELECT 'load_status', 'load_id', load_id FROM load_history
),
children(table_name, keys) AS (
    SELECT 'nds_sales', [branch_id, city_id, customer_id, product_line_id, payment_id] FROM nds_sales
    UNION ALL
    SELECT 'fact_sales', [branch_id, city_id, customer_id, product_line_id, payment_id, date_id, time_id]
    FROM fact_sales
    UNION ALL SELECT 'load_status', [load_id] FROM load_status
),
declared AS (
    SELECT table_name, unnest(names) || '_id' AS column_name, generate_subscripts(names, 1) AS place
    FROM (
        VALUES
            ('nds_sales', ['branch', 'city', 'customer', 'product_line', 'payment']),
            ('fact_sales', ['branch', 'city', 'customer', 'product_line', 'payment', 'date', 'time']),
            ('load_status', ['load'])
    ) t(table_name, names)
)
SELECT table_name, column_name,
    count(keys) AS row_count,
    count(keys) - count(c.key) AS null_count,
    count(c.key) - count(p.key) AS orphan_count,
    count(DISTINCT c.key) - count(DISTINCT p.key) AS orphan_keys,
    orphan_count = 0 AS passed
FROM (SELECT *, keys[place] AS key FROM declared LEFT JOIN children USING (table_name)) c
LEFT JOIN parents p USING (table_name, column_name, key)
GROUP BY table_name, column_name
