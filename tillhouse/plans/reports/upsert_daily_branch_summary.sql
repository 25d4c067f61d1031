SELECT branch_name AS branch, sale_date, count(*) AS sale_count, sum(quantity)::BIGINT AS quantity_sum,
    sum(total)::DECIMAL(20, 2) AS total_sum, sum(gross_income)::DECIMAL(20, 2) AS income_sum,
    CASE WHEN bool_and(is_transferred) THEN 'unchanged' WHEN bool_or(is_transferred) THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM named_sales WHERE is_transferred IS NOT NULL GROUP BY ALL
