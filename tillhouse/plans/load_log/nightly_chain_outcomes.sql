WITH runs AS (
    SELECT *, split_part(dag_id, '.', 1) AS stage, dag_id[length(stage) + 2:] AS feed,
        start_time::DATE AS run_date, if(status = 'success', end_time, NULL) AS done_at
    FROM load_history WHERE contains(dag_id, '.') AND stage IN ('fetch', 'ingest', 'transfer')
),
fetched AS (
    SELECT *, min(done_at) FILTER (stage = 'fetch') OVER (PARTITION BY feed, run_date) AS fetched_at
    FROM runs
),
ingested AS (
    SELECT *, min(done_at) FILTER (stage = 'ingest' AND start_time >= fetched_at)
        OVER (PARTITION BY feed, run_date) AS ingested_at
    FROM fetched
),
nights AS (
    SELECT feed, run_date, fetched_at, ingested_at, count(*) AS run_count, min(start_time) AS began_at,
        min(done_at) FILTER (stage = 'transfer' AND start_time >= ingested_at) AS finished_at
    FROM ingested GROUP BY ALL
)
SELECT feed, run_date, run_count,
    CASE WHEN fetched_at IS NULL THEN 'fetch' WHEN ingested_at IS NULL THEN 'ingest'
        WHEN finished_at IS NULL THEN 'transfer' END AS stopped_at,
    finished_at, (epoch_us(finished_at) - epoch_us(began_at)) / 1e6 AS elapsed_seconds
FROM nights
