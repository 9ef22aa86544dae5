WITH RECURSIVE /*common*/,
edges AS (SELECT DISTINCT start_station_id AS src, end_station_id AS dst FROM june
          WHERE end_station_id IS NOT NULL),
walk(station_id, hops) AS (
  SELECT '519', 0
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.station_id
  WHERE w.hops < (SELECT count(*) FROM edges)
)
SELECT station_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY station_id
