WITH /*common*/
SELECT request_id, station_id, time_start, time_end, extras FROM parsed_req
