WITH /*common*/,
u AS (SELECT user_id, start_station_id, end_station_id, count(*) AS trips FROM june
      WHERE user_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
    start_station_id, end_station_id, trips FROM u) WHERE rank <= 3
