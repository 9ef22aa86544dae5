WITH /*common*/
SELECT file_name, line_no, start_time, time_key FROM valid
