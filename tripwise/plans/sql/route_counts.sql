WITH /*common*/
SELECT start_station_id, end_station_id, trips FROM june_routes
