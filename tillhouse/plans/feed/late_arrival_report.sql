SELECT landed_date, days_late, count(*) AS sale_count, sum(total)::DECIMAL(20, 2) AS total_sum, share_within
FROM (
    SELECT total, landed_at::DATE AS landed_date, (landed_date - sale_date)::INTEGER AS days_late,
        cume_dist() OVER (PARTITION BY landed_date ORDER BY days_late) AS share_within
    FROM first_in_feed
)
GROUP BY ALL
