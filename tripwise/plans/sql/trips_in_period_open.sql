WITH /*common*/
SELECT trip_id, start_time, start_station_id, end_station_id, user_id FROM cur
WHERE start_time > TIMESTAMP '2025-06-01 00:00:00' AND start_time < TIMESTAMP '2025-06-30 23:59:59'
