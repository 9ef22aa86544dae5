cur AS (
  SELECT * EXCLUDE (version_) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trip_id
      ORDER BY recorded_at DESC NULLS LAST, stop_time DESC NULLS LAST,
               end_station_id DESC NULLS LAST, user_id DESC NULLS LAST, start_time DESC NULLS LAST,
               start_station_id DESC NULLS LAST, board_id DESC NULLS LAST, user_type DESC NULLS LAST,
               duration_s DESC NULLS LAST, start_station_name DESC NULLS LAST, end_station_name DESC NULLS LAST) AS version_
    FROM trip_feed)
  WHERE version_ = 1
),
june AS (
  SELECT * FROM cur
  WHERE start_time BETWEEN TIMESTAMP '2025-06-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:59'
),
june_routes AS (
  SELECT start_station_id, end_station_id, count(*) AS trips
  FROM june WHERE end_station_id IS NOT NULL
  GROUP BY ALL
),
offers AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, start_time FROM cur
  UNION ALL
  SELECT end_station_id, end_station_name, start_time FROM cur
),
directory AS (
  SELECT station_id,
         arg_max(station_name, (last_seen, station_name)) AS station_name,
         count(*) AS name_count
  FROM (SELECT station_id, station_name, max(start_time) AS last_seen
        FROM offers WHERE station_id IS NOT NULL AND station_name IS NOT NULL
        GROUP BY ALL)
  GROUP BY station_id
),
csv_split AS (
  SELECT file_name, line_no, line,
    CASE WHEN line IS NULL OR regexp_full_match(line, '\s*') THEN []::VARCHAR[]
    ELSE list_transform(
      regexp_extract_all(line, '(?:^|,)\s*("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: regexp_replace(
        CASE WHEN regexp_full_match(regexp_replace(f, '^\s+|\s+$', '', 'g'), '"[\s\S]*"')
             THEN replace(substring(regexp_replace(f, '^\s+|\s+$', '', 'g'), 2,
                                    length(regexp_replace(f, '^\s+|\s+$', '', 'g')) - 2),
                          '""', '"')
             ELSE f END,
        '^\s+|\s+$', '', 'g'))
    END AS fields
  FROM trip_csv
),
csv_timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(fields[2], '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}')
         THEN try_strptime(fields[2], '%m/%d/%Y %H:%M:%S') END AS parsed_start
  FROM csv_split
),
checked AS (
  SELECT file_name, line_no, line, fields, len(fields) AS n_fields,
    CASE
      WHEN line IS NULL OR regexp_full_match(line, '\s*') THEN 'blank'
      WHEN fields[1] IS NULL OR NOT regexp_full_match(fields[1], '[+-]?(\d+(\.\d*)?|\.\d+)')
        THEN 'non_numeric'
      WHEN parsed_start IS NULL THEN 'bad_time'
      WHEN len(fields) < 9 OR fields[4] = '' OR fields[8] = '' THEN 'missing_station'
    END AS reject_reason,
    parsed_start AS start_time,
    nullif(fields[4], '') AS start_station_id,
    nullif(fields[5], '') AS start_station_name,
    nullif(fields[8], '') AS end_station_id,
    nullif(fields[9], '') AS end_station_name,
    nullif(fields[10], '') AS user_id,
    nullif(fields[11], '') AS board_id
  FROM csv_timed
),
valid AS (
  SELECT file_name, line_no, start_time, start_station_id, start_station_name,
         end_station_id, end_station_name, user_id, board_id,
         CAST(strftime(start_time, '%Y%m%d%H%M%S') AS BIGINT) AS time_key
  FROM checked WHERE reject_reason IS NULL
),
req_vals AS (
  SELECT request_id, line,
    list_transform(string_split(line, ','),
      lambda v: regexp_replace(
        CASE WHEN regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '"[\s\S]*"')
             THEN substring(regexp_replace(v, '^\s+|\s+$', '', 'g'), 2,
                            length(regexp_replace(v, '^\s+|\s+$', '', 'g')) - 2)
             ELSE v END,
        '^\s+|\s+$', '', 'g')) AS v
  FROM route_requests
),
parsed_req AS (
  SELECT request_id,
    CASE WHEN NOT regexp_full_match(line, '\s*') AND v[1] <> '' THEN v[1] END AS station_id,
    CASE WHEN regexp_full_match(v[2], '\d+') THEN TRY_CAST(v[2] AS BIGINT) END AS time_start,
    CASE WHEN regexp_full_match(v[3], '\d+') THEN TRY_CAST(v[3] AS BIGINT) END AS time_end,
    CASE WHEN len(v) > 3
         THEN map(list_transform(range(3, len(v)), lambda i: CAST(i AS VARCHAR)), v[4:])
         ELSE map([]::VARCHAR[], []::VARCHAR[]) END AS extras
  FROM req_vals
),
req_checks AS (
  SELECT request_id,
    CASE
      WHEN regexp_full_match(line, '\s*') THEN 'blank'
      WHEN len(v) < 3 OR v[1] = '' OR v[2] = '' OR v[3] = '' THEN 'missing_value'
      WHEN NOT (regexp_full_match(v[2], '\d{14}') AND try_strptime(v[2], '%Y%m%d%H%M%S') IS NOT NULL)
        OR NOT (regexp_full_match(v[3], '\d{14}') AND try_strptime(v[3], '%Y%m%d%H%M%S') IS NOT NULL)
        THEN 'bad_bound'
      WHEN CAST(v[2] AS BIGINT) > CAST(v[3] AS BIGINT) THEN 'reversed'
      ELSE 'valid'
    END AS outcome
  FROM req_vals
)
