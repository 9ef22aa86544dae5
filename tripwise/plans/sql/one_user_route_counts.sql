WITH /*common*/
SELECT start_station_id, end_station_id, count(*) AS trips FROM cur
WHERE user_id = '9000017' AND end_station_id IS NOT NULL
  AND start_time BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
GROUP BY ALL
