WITH /*common*/, routes AS (SELECT DISTINCT start_station_id, end_station_id FROM cur
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
keyed AS (SELECT *, start_station_id || end_station_id AS plain_key,
                 count(*) OVER (PARTITION BY start_station_id || end_station_id) AS routes_sharing
          FROM routes)
SELECT start_station_id, end_station_id, plain_key, routes_sharing FROM keyed
WHERE routes_sharing >= 2
