SELECT
    [
        'city,product_line,payment', 'city,product_line', 'city,payment', 'city',
        'product_line,payment', 'product_line', 'payment', 'all'
    ][grouping(city, product_line, payment) + 1] AS grouped_by,
    city, product_line, payment, count(*) AS sale_count, sum(quantity)::BIGINT AS quantity_sum,
    sum(total)::DECIMAL(20, 2) AS total_sum, sum(rating)::DOUBLE / count(*) AS mean_rating
FROM named_facts GROUP BY CUBE (city, product_line, payment) HAVING count(*) > 0
