WITH /*common*/
SELECT start_station_id, list_sort(list(DISTINCT end_station_id)) AS end_stations,
       CAST(count(DISTINCT end_station_id) AS INTEGER) AS n_ends
FROM cur WHERE end_station_id IS NOT NULL GROUP BY start_station_id
