WITH /*common*/,
h AS (SELECT end_station_id, count(*) AS trips
      FROM valid, (SELECT station_id, time_start, time_end FROM parsed_req WHERE request_id = 1310) r
      WHERE valid.start_station_id = r.station_id
        AND valid.time_key BETWEEN r.time_start AND r.time_end
      GROUP BY end_station_id)
SELECT end_station_id, trips,
       CAST(row_number() OVER (ORDER BY trips DESC, end_station_id) AS INTEGER) AS rank,
       end_station_id || ': ' || trips AS line
FROM h
