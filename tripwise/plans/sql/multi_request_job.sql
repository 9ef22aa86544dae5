WITH /*common*/
SELECT p.request_id, p.station_id, c.end_station_id, count(*) AS trips
FROM parsed_req p JOIN cur c
  ON c.start_station_id = p.station_id
 AND CAST(strftime(c.start_time, '%Y%m%d%H%M%S') AS BIGINT) BETWEEN p.time_start AND p.time_end
WHERE c.end_station_id IS NOT NULL
GROUP BY ALL
