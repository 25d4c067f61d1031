WITH days AS (
    SELECT branch, sale_date, sum(total)::DECIMAL(20, 2) AS day_total FROM named_facts GROUP BY ALL
)
SELECT d.*,
    (sum(e.day_total) FILTER (d.sale_date - e.sale_date < 7))::DECIMAL(20, 2) AS week_total,
    (sum(e.day_total) FILTER (d.sale_date - e.sale_date < day(d.sale_date)))::DECIMAL(20, 2)
        AS month_to_date,
    max(e.day_total) FILTER (d.sale_date - e.sale_date = 7) AS week_ago_total
FROM days d JOIN days e ON d.branch = e.branch AND d.sale_date - e.sale_date BETWEEN 0 AND 31
GROUP BY ALL
