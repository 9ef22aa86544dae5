WITH /*common*/
SELECT r.start_station_id, r.end_station_id, s.station_name AS name_start,
       e.station_name AS name_end, r.trips
FROM june_routes r
LEFT JOIN directory s ON s.station_id = r.start_station_id
LEFT JOIN directory e ON e.station_id = r.end_station_id
