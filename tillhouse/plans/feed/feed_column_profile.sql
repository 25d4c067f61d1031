SELECT field_name,
    count(line_no) AS row_count,
    count(line_no) - count(raw_value) AS null_count,
    count(*) FILTER (missing) AS missing_count,
    count(reason) FILTER (NOT missing) AS fault_count,
    count(DISTINCT raw_value) FILTER (NOT missing) AS distinct_count,
    (max(length(raw_value)) FILTER (NOT missing))::INTEGER AS max_length
FROM fields LEFT JOIN feed_cells USING (field_name)
GROUP BY field_name
