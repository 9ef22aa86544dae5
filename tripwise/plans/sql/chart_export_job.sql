WITH /*common*/
SELECT start_station_id,
       list({'end_station_id': end_station_id, 'trips': trips} ORDER BY trips DESC, end_station_id) AS bars,
       sum(trips) AS total
FROM june_routes GROUP BY start_station_id
