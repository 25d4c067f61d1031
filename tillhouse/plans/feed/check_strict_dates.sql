SELECT raw_value AS date_text, count(*) AS row_count,
    if(raw_value LIKE '%/%', stored, NULL)::DATE AS strict_date, stored::DATE AS flexible_date
FROM feed_cells WHERE field_name = 'sale_date' AND NOT missing
GROUP BY raw_value, stored
