SELECT branch_name AS branch, name AS measure, count(*) AS sale_count,
    avg(value) AS mean_value, stddev_samp(value) AS sd_value, min(value) AS min_value,
    list_sort(list(value))[(sale_count + 3) // 4] AS q1,
    list_sort(list(value))[(sale_count + 1) // 2] AS median,
    list_sort(list(value))[(3 * sale_count + 3) // 4] AS q3,
    max(value) AS max_value
FROM (
    UNPIVOT (
        SELECT branch_name, COLUMNS([
            'unit_price', 'quantity', 'tax_5_percent', 'total', 'cost_of_goods_sold',
            'gross_margin_percentage', 'gross_income', 'rating'
        ])::DOUBLE
        FROM named_sales
    ) ON COLUMNS(* EXCLUDE (branch_name))
)
GROUP BY branch_name, name
