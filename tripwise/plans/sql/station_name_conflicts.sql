WITH /*common*/,
s AS (SELECT station_id, station_name, count(*) AS offers, min(start_time) AS first_seen,
             max(start_time) AS last_seen
      FROM offers WHERE station_id IS NOT NULL AND station_name IS NOT NULL GROUP BY ALL)
SELECT * FROM s WHERE station_id IN (SELECT station_id FROM s GROUP BY station_id HAVING count(*) >= 2)
