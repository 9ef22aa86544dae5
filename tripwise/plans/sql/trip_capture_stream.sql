WITH /*common*/
SELECT file_name, line_no, start_time, CAST(start_time AS DATE) AS trip_date,
       start_station_id, start_station_name, end_station_id, end_station_name, user_id
FROM valid
