WITH /*common*/,
m AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, start_station_id,
             end_station_id, count(*) AS trips
      FROM cur WHERE end_station_id IS NOT NULL AND year(start_time) = 2025 GROUP BY ALL)
SELECT * FROM (
  SELECT month,
    CAST(row_number() OVER (PARTITION BY month ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
    start_station_id, end_station_id, trips FROM m) WHERE rank <= 10
