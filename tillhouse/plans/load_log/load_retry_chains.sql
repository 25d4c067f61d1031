SELECT first(load_id ORDER BY turn) AS first_load_id, dag_id, task_id, min(start_time) AS first_start,
    count(*) FILTER (NOT succeeded) AS attempts,
    last(error_message ORDER BY turn) FILTER (NOT succeeded) AS last_error,
    max(load_id) FILTER (succeeded) AS recovered_by,
    (epoch_us(max(end_time) FILTER (succeeded)) - epoch_us(first_start)) / 1e6 AS recovery_seconds
FROM (
    SELECT *, status = 'success' AS succeeded, row_number() OVER runs AS turn,
        sum(succeeded::INTEGER) OVER runs - succeeded::INTEGER AS successes_before
    FROM load_history
    WINDOW runs AS (PARTITION BY dag_id, task_id ORDER BY start_time, load_id)
)
GROUP BY dag_id, task_id, successes_before HAVING attempts > 0
