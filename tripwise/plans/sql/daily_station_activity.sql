WITH /*common*/,
f AS (SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS day, 1 AS d, 0 AS a FROM cur
      UNION ALL
      SELECT end_station_id, CAST(stop_time AS DATE), 0, 1 FROM cur
      WHERE end_station_id IS NOT NULL AND stop_time IS NOT NULL)
SELECT station_id, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals
FROM f GROUP BY ALL
