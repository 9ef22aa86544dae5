WITH /*common*/
SELECT file_name, line_no,
  CASE WHEN regexp_full_match(fields[1], '[+-]?\d+') THEN TRY_CAST(fields[1] AS BIGINT) END AS duration_s,
  start_time, start_station_id, start_station_name, end_station_id, end_station_name, user_id
FROM checked
