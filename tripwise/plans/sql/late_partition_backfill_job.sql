WITH /*common*/
SELECT CAST(start_time AS DATE) AS trip_date, start_station_id, end_station_id, count(*) AS trips
FROM cur WHERE end_station_id IS NOT NULL GROUP BY ALL
