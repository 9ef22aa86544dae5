WITH /*common*/
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
         start_station_id, end_station_id, trips FROM june_routes)
WHERE rank <= 10
