WITH /*common*/
SELECT * FROM (
  SELECT start_station_id, end_station_id, trips,
    CAST(row_number() OVER (PARTITION BY start_station_id ORDER BY trips DESC, end_station_id) AS INTEGER) AS rank
  FROM june_routes) WHERE rank <= 10
