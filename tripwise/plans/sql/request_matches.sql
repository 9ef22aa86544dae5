WITH /*common*/,
reqs AS (
  SELECT p.request_id, p.station_id, p.time_start, p.time_end,
         CASE WHEN p.extras['3'] IN ('start', 'end') THEN p.extras['3'] END AS side
  FROM parsed_req p JOIN req_checks c USING (request_id) WHERE c.outcome = 'valid'
),
keyed AS (SELECT trip_id, start_station_id, end_station_id,
                 CAST(strftime(start_time, '%Y%m%d%H%M%S') AS BIGINT) AS time_key FROM cur)
SELECT r.request_id, t.trip_id, r.side
FROM reqs r JOIN keyed t ON t.time_key BETWEEN r.time_start AND r.time_end
 AND (r.side IS NULL
      OR (r.side = 'start' AND t.start_station_id = r.station_id)
      OR (r.side = 'end' AND t.end_station_id = r.station_id))
