WITH /*common*/
SELECT request_id, outcome FROM req_checks
