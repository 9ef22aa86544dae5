WITH /*common*/
SELECT start_station_id AS station_id,
       count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) / count(*) AS share
FROM june GROUP BY start_station_id
HAVING count(*) FILTER (WHERE end_station_id = start_station_id) > 0
