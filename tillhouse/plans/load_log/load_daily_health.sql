SELECT start_time::DATE AS run_date, split_part(dag_id, '.', 1) AS stage,
    count(*) AS run_count,
    count(*) FILTER (status = 'success') AS success_count,
    count(*) FILTER (status = 'failed') AS failed_count,
    run_count - success_count - failed_count AS open_count,
    count(*) FILTER (status = 'success' AND row_count = 0) AS empty_count,
    coalesce(sum(row_count) FILTER (status = 'success'), 0)::BIGINT AS rows_handled,
    sum(epoch_us(end_time) - epoch_us(start_time)) / 1e6 / count(end_time) AS mean_seconds,
    max(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS max_seconds
FROM load_history GROUP BY run_date, stage
