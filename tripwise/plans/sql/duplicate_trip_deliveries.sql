SELECT trip_id, sum(n) AS deliveries, count(*) AS versions,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM (SELECT *, count(*) AS n FROM trip_feed GROUP BY ALL)
GROUP BY trip_id HAVING sum(n) > 1
