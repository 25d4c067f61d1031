SELECT *,
    file_name > min(file_name) OVER (PARTITION BY customer_type, gender) OR EXISTS (
        SELECT 1 FROM nds_customer c WHERE c.customer_type = f.customer_type AND c.gender = f.gender
    ) AS is_repeat
FROM (SELECT DISTINCT file_name, customer_type, gender FROM valid_feed) f
