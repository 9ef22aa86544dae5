WITH /*common*/
SELECT trip_id, board_id, user_id, user_type, start_time, stop_time, duration_s,
       start_station_id, start_station_name, end_station_id, end_station_name, recorded_at
FROM cur
