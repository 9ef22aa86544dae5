WITH /*common*/
SELECT file_name, coalesce(reject_reason, 'valid') AS outcome, count(*) AS lines
FROM checked GROUP BY ALL
