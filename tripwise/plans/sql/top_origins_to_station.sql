WITH /*common*/
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id) AS INTEGER) AS rank,
         start_station_id, trips
  FROM june_routes WHERE end_station_id = '519') WHERE rank <= 10
