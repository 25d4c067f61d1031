SELECT *, strftime(sale_date, '%Y-%m') AS sale_month, isodow(sale_date)::INTEGER AS weekday,
    hour(sale_time::TIME)::INTEGER AS hour
FROM named_facts
