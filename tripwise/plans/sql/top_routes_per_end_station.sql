WITH /*common*/
SELECT * FROM (
  SELECT end_station_id, start_station_id, trips,
    CAST(row_number() OVER (PARTITION BY end_station_id ORDER BY trips DESC, start_station_id) AS INTEGER) AS rank
  FROM june_routes) WHERE rank <= 10
