WITH /*common*/,
t AS (SELECT trip_id, start_station_id, end_station_id,
        start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM docks) AS bs,
        end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM docks) AS be
      FROM cur)
SELECT trip_id, start_station_id, end_station_id,
  CASE WHEN bs AND be THEN 'both' WHEN bs THEN 'start' ELSE 'end' END AS unknown_side
FROM t WHERE bs OR be
