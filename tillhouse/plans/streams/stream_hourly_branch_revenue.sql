SELECT branch_name AS branch, date_trunc('hour', sale_date + sale_time::TIME) AS hour_start,
    count(*) AS sale_count, sum(total)::DECIMAL(20, 2) AS total_sum
FROM named_sales GROUP BY ALL
