SELECT sale_id, s.customer_id AS old_customer_id, coalesce(kept_id, s.customer_id) AS customer_id,
    customer_type, gender
FROM nds_sales s
LEFT JOIN (
    SELECT *, min(customer_id) OVER (PARTITION BY customer_type, gender) AS kept_id FROM nds_customer
) USING (customer_id)
