SELECT sale_time, hour(sale_time::TIME) AS hour, minute(sale_time::TIME) AS minute,
    second(sale_time::TIME) AS second, bool_and(from_sale) AS is_new
FROM (
    SELECT sale_time, true AS from_sale FROM pending
    UNION ALL SELECT member_value, false FROM dim_members WHERE dim_name = 'time'
)
GROUP BY sale_time
