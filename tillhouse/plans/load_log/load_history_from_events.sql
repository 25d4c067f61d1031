SELECT load_id, event_count, first_time AS start_time,
    if(outcome = 'in_progress', NULL, status_time) AS end_time,
    outcome AS status, if(outcome = 'failed', message, NULL) AS error_message
FROM latest_events
