SELECT branch, isodow(sale_date)::INTEGER AS weekday, hour(sale_time::TIME)::INTEGER AS hour,
    count(*) AS sale_count, count(DISTINCT sale_date) AS day_count,
    sum(total)::DECIMAL(20, 2) AS total_sum
FROM named_facts WHERE sale_date IS NOT NULL AND sale_time IS NOT NULL GROUP BY ALL
