WITH /*common*/
SELECT file_name, line_no, start_time, CAST(CAST(year(start_time) AS VARCHAR) || '0' || CAST(month(start_time) AS VARCHAR) || CAST(day(start_time) AS VARCHAR) || strftime(start_time, '%H%M%S') AS BIGINT) AS legacy_key FROM valid
