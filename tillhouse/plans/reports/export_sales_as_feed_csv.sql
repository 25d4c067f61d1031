SELECT COLUMNS(*)::VARCHAR
FROM (
    SELECT sale.* REPLACE (
        strftime(sale_date, '%-m/%-d/%Y') AS sale_date,
        strftime(sale_date + sale_time::TIME, '%-H:%M') AS sale_time
    )
    FROM named_sales WHERE found
)
