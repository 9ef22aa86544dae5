SELECT station_id, CAST(ts AS DATE) AS day,
       count(DISTINCT event_id) AS returns
FROM dock_events WHERE kind = 'return' GROUP BY ALL
