WITH /*common*/,
r AS (SELECT start_station_id, end_station_id, count(*) AS trips FROM june
      WHERE user_id = '9000017' AND end_station_id IS NOT NULL GROUP BY ALL)
SELECT r.start_station_id, r.end_station_id, s.station_name AS name_start,
       e.station_name AS name_end, r.trips
FROM r LEFT JOIN directory s ON s.station_id = r.start_station_id
       LEFT JOIN directory e ON e.station_id = r.end_station_id
