WITH /*common*/,
k AS (SELECT file_name, line_no, start_time, time_key, CAST(CAST(year(start_time) AS VARCHAR) || '0' || CAST(month(start_time) AS VARCHAR) || CAST(day(start_time) AS VARCHAR) || strftime(start_time, '%H%M%S') AS BIGINT) AS legacy_key FROM valid)
SELECT *, time_key BETWEEN 20250901000000 AND 20251031235959 AS in_canonical,
          legacy_key BETWEEN 20250901000000 AND 20251031235959 AS in_legacy
FROM k
WHERE (time_key BETWEEN 20250901000000 AND 20251031235959)
   <> (legacy_key BETWEEN 20250901000000 AND 20251031235959)
