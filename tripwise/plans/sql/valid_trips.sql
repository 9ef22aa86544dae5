WITH /*common*/
SELECT file_name, line_no, start_time, start_station_id, start_station_name, end_station_id, end_station_name, user_id, board_id FROM valid
