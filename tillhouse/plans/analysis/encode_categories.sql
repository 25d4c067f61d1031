SELECT field_name, raw_value AS category, value::INTEGER AS code, count(*) AS row_count
FROM variables WHERE kind = 'text' GROUP BY ALL
