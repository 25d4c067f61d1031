SELECT load_id, h.status AS history_status, outcome AS event_status, coalesce(event_count, 0) AS event_count
FROM load_history h FULL JOIN latest_events USING (load_id)
WHERE h.status IS DISTINCT FROM outcome
