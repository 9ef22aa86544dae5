WITH /*common*/
SELECT trip_id, start_time, start_station_id, end_station_id, user_id FROM june WHERE start_station_id = '519'
