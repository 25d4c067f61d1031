WITH headers AS (
    SELECT w.delivery_id, w.file_name, body, coalesce(cells, []) AS names, known,
        [list_position(names, name) FOR name IN known IF list_contains(names, name)] AS places
    FROM waiting_files w LEFT JOIN file_lines l ON l.delivery_id = w.delivery_id AND line_no = 0,
        (SELECT list(header ORDER BY place) AS known FROM fields)
)
SELECT h.file_name,
    CASE WHEN starts_with(body, chr(65279)) THEN 'real' WHEN starts_with(body, 'ï»¿') THEN 'garbled'
        ELSE 'none' END AS mark,
    concat_ws('|', [name FOR name IN known IF NOT list_contains(names, name)].list_aggr('string_agg', '|'))
        AS absent_headers,
    concat_ws('|', [name FOR name, i IN names IF NOT list_contains(places, i)].list_aggr('string_agg', '|'))
        AS extra_headers,
    places <> list_sort(places) AS reordered,
    count(shape) AS record_count,
    count(*) FILTER (shape = 'short') AS short_records,
    count(*) FILTER (shape = 'long') AS long_records
FROM headers h LEFT JOIN records USING (delivery_id)
GROUP BY ALL
