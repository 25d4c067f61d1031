SELECT run_no, event_no, stage,
    CASE WHEN event_no = 1 THEN 'processing' WHEN run_no = 1 THEN 'failed'
        ELSE 'completed' END AS event_status,
    if(run_no = 1, 'failed', 'success') AS run_status, row_count, run_no = 1 AS has_error
FROM (
    VALUES
        (1, 'ingest', NULL),
        (2, 'ingest', (SELECT count(*) FROM valid_feed WHERE NOT is_copy)),
        (3, 'transfer', (SELECT count(*) FROM first_in_feed)),
        (4, 'transfer', 0)
) runs(run_no, stage, row_count), (VALUES (1), (2)) events(event_no)
