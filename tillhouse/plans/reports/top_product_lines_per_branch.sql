SELECT branch, sale_month,
    (row_number() OVER (PARTITION BY branch, sale_month ORDER BY total_sum DESC, product_line))::INTEGER
        AS place,
    product_line, sale_count, total_sum
FROM (
    SELECT branch, strftime(sale_date, '%Y-%m') AS sale_month, product_line, count(*) AS sale_count,
        sum(total)::DECIMAL(20, 2) AS total_sum
    FROM named_facts WHERE branch || sale_date || product_line IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 3
