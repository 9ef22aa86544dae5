WITH /*common*/
SELECT start_station_id, count(*) AS trips FROM june
WHERE end_station_id = '519' GROUP BY start_station_id
