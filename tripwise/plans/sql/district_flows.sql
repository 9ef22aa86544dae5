WITH /*common*/
SELECT s.district AS start_district, e.district AS end_district, count(*) AS trips
FROM cur LEFT JOIN docks s ON s.station_id = start_station_id LEFT JOIN docks e ON e.station_id = end_station_id
WHERE end_station_id IS NOT NULL
GROUP BY ALL
