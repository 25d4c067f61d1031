SELECT sale_date, year(sale_date) AS year, quarter(sale_date) AS quarter, month(sale_date) AS month,
    day(sale_date) AS day, rpad(dayname(sale_date), 9, ' ') AS day_of_week, bool_and(from_sale) AS is_new
FROM (
    SELECT sale_date, true AS from_sale FROM pending
    UNION ALL SELECT member_value::DATE, false FROM dim_members WHERE dim_name = 'date'
)
GROUP BY sale_date
