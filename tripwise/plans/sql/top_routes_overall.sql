WITH /*common*/,
y AS (SELECT start_station_id, end_station_id, count(*) AS trips FROM cur
      WHERE end_station_id IS NOT NULL
        AND start_time BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
      GROUP BY ALL)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
         start_station_id, end_station_id, trips FROM y)
WHERE rank <= 10
