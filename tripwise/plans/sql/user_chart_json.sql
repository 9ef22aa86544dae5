WITH /*common*/,
u AS (SELECT user_id, start_station_id, end_station_id, count(*) AS trips FROM june
      WHERE user_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL)
SELECT user_id,
  list({'start_station_id': start_station_id, 'end_station_id': end_station_id, 'trips': trips}
       ORDER BY trips DESC, start_station_id, end_station_id) AS bars,
  sum(trips) AS total
FROM u GROUP BY user_id
