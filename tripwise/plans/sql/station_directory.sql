WITH /*common*/
SELECT station_id, station_name, name_count FROM directory
