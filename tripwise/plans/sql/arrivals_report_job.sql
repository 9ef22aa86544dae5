WITH /*common*/
SELECT end_station_id, count(*) AS trips, end_station_id || ': ' || count(*) AS line
FROM valid, (SELECT station_id, time_start, time_end FROM parsed_req WHERE request_id = 1310) r
WHERE valid.time_key > r.time_start AND valid.time_key < r.time_end
GROUP BY end_station_id
