WITH /*common*/
SELECT end_station_id AS station_id, sum(trips) AS trips FROM june_routes
WHERE end_station_id NOT IN (SELECT station_id FROM docks)
GROUP BY end_station_id
