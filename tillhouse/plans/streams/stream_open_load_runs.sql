SELECT load_id, status AS last_status, first_time, status_time AS last_time, event_count
FROM latest_events WHERE outcome = 'in_progress'
