WITH /*common*/
SELECT start_station_id, count(*) AS trips FROM june GROUP BY start_station_id
