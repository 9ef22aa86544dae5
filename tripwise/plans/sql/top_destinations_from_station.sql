WITH /*common*/
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY trips DESC, end_station_id) AS INTEGER) AS rank,
         end_station_id, trips
  FROM june_routes WHERE start_station_id = '519') WHERE rank <= 10
