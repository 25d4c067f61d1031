SELECT grain,
    if(depth > 0, year(sale_date), NULL)::INTEGER AS year,
    if(depth > 1, quarter(sale_date), NULL)::INTEGER AS quarter,
    if(depth > 2, month(sale_date), NULL)::INTEGER AS month,
    count(*) AS sale_count,
    sum(total)::DECIMAL(20, 2) AS total_sum,
    sum(tax_5_percent)::DECIMAL(20, 2) AS tax_sum,
    sum(cost_of_goods_sold)::DECIMAL(20, 2) AS cost_sum,
    sum(gross_income)::DECIMAL(20, 2) AS income_sum,
    100 * sum(gross_income)::DOUBLE / nullif(sum(total), 0)::DOUBLE AS margin_percent
FROM named_facts, (VALUES (0, 'all'), (1, 'year'), (2, 'quarter'), (3, 'month')) g(depth, grain)
WHERE depth = 0 OR sale_date IS NOT NULL
GROUP BY ALL
