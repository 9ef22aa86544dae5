WITH /*common*/
SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, start_station_id, end_station_id,
       count(*) AS trips
FROM cur WHERE end_station_id IS NOT NULL GROUP BY ALL
