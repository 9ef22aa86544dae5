WITH /*common*/
SELECT file_name, line_no, line, reject_reason FROM checked WHERE reject_reason IS NOT NULL
