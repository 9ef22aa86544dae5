WITH /*common*/,
f AS (SELECT start_station_id AS station_id, 1 AS d, 0 AS a FROM june
      UNION ALL
      SELECT end_station_id, 0, 1 FROM june WHERE end_station_id IS NOT NULL)
SELECT station_id, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net
FROM f GROUP BY station_id
