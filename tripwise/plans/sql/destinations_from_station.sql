WITH /*common*/
SELECT end_station_id, count(*) AS trips FROM june
WHERE start_station_id = '519' AND end_station_id IS NOT NULL GROUP BY end_station_id
