SELECT 'nds_sales' AS table_name, 'nds' AS layer, count(*) AS row_count, max(sale_id) AS last_id
FROM nds_sales
UNION ALL SELECT 'nds_branch', 'nds', count(*), max(branch_id) FROM nds_branch
UNION ALL SELECT 'nds_city', 'nds', count(*), max(city_id) FROM nds_city
UNION ALL SELECT 'nds_customer', 'nds', count(*), max(customer_id) FROM nds_customer
UNION ALL SELECT 'nds_product_line', 'nds', count(*), max(product_line_id) FROM nds_product_line
UNION ALL SELECT 'nds_payment', 'nds', count(*), max(payment_id) FROM nds_payment
UNION ALL SELECT 'fact_sales', 'dds', count(*), max(sale_id) FROM fact_sales
UNION ALL SELECT 'load_history', 'audit', count(*), max(load_id) FROM load_history
UNION ALL SELECT 'load_status', 'audit', count(*), max(load_status_id) FROM load_status
UNION ALL
SELECT 'dim_' || dim_name, 'dds', count(member_id), max(member_id)
FROM unnest(['branch', 'city', 'customer', 'product_line', 'payment', 'date', 'time']) d(dim_name)
LEFT JOIN dim_members USING (dim_name)
GROUP BY dim_name
