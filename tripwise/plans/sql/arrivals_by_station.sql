WITH /*common*/
SELECT end_station_id, count(*) AS trips FROM cur
WHERE start_time > TIMESTAMP '2025-06-01 00:00:00' AND start_time < TIMESTAMP '2025-06-30 23:59:59'
  AND end_station_id IS NOT NULL
GROUP BY end_station_id
