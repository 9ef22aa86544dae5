WITH /*common*/
SELECT user_id, start_station_id, end_station_id, count(*) AS trips FROM june
WHERE user_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
