WITH /*common*/
SELECT start_station_id, end_station_id, count(*) AS trips FROM valid GROUP BY ALL
