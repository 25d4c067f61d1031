SELECT load_id, dag_id, start_time, status, end_time IS NULL AS is_open,
    (epoch_us(coalesce(end_time, present)) - epoch_us(start_time)) / 1e6 AS elapsed_seconds
FROM load_history, (SELECT greatest(max(start_time), max(end_time)) AS present FROM load_history)
WHERE elapsed_seconds > 3600
