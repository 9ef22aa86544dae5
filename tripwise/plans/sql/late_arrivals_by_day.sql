SELECT CAST(start_time AS DATE) AS trip_date, count(*) AS late_rows,
       count(DISTINCT trip_id) AS late_trips, max(recorded_at) AS last_recorded_at
FROM trip_feed
WHERE recorded_at > stop_time + INTERVAL 1 HOUR
   OR (stop_time IS NULL AND recorded_at > start_time + INTERVAL 1 DAY)
GROUP BY ALL
