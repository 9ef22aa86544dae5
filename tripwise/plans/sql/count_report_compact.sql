WITH /*common*/
SELECT start_station_id || ':' || count(*) AS line FROM june GROUP BY start_station_id
