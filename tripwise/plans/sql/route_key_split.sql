WITH /*common*/, routes AS (SELECT DISTINCT start_station_id, end_station_id FROM cur
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL)
SELECT lpad(start_station_id, 5, '0') || lpad(end_station_id, 5, '0') AS route_key,
       start_station_id, end_station_id
FROM routes
WHERE regexp_full_match(start_station_id, '0|[1-9][0-9]{0,4}') AND regexp_full_match(end_station_id, '0|[1-9][0-9]{0,4}')
