WITH /*common*/,
jul AS (SELECT start_station_id, end_station_id, count(*) AS trips FROM cur
        WHERE end_station_id IS NOT NULL
          AND start_time BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2025-07-31 23:59:59'
        GROUP BY ALL),
runs AS (
  SELECT TIMESTAMP '2025-06-01 00:00:00' AS period_start, TIMESTAMP '2025-06-30 23:59:59' AS period_end,
         'start' AS side, start_station_id AS station_id, start_station_id, end_station_id, trips,
         row_number() OVER (PARTITION BY start_station_id ORDER BY trips DESC, end_station_id) AS rank
  FROM june_routes
  UNION ALL
  SELECT TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-07-31 23:59:59', 'start', start_station_id,
         start_station_id, end_station_id, trips,
         row_number() OVER (PARTITION BY start_station_id ORDER BY trips DESC, end_station_id)
  FROM jul
  UNION ALL
  SELECT TIMESTAMP '2025-06-01 00:00:00', TIMESTAMP '2025-06-30 23:59:59', 'end', end_station_id,
         start_station_id, end_station_id, trips,
         row_number() OVER (PARTITION BY end_station_id ORDER BY trips DESC, start_station_id)
  FROM june_routes)
SELECT period_start, period_end, side, station_id, start_station_id, end_station_id, trips,
       CAST(rank AS INTEGER) AS rank, 10 AS k
FROM runs WHERE rank <= 10
