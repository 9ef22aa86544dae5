WITH /*common*/
SELECT trip_id, CAST(start_time AS DATE) AS trip_date, start_time, start_station_id,
       end_station_id, user_id
FROM cur
WHERE start_time BETWEEN TIMESTAMP '2025-06-10 00:00:00' AND TIMESTAMP '2025-06-12 23:59:59'
