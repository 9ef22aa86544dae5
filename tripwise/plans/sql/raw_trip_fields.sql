WITH /*common*/
SELECT file_name, line_no, fields, CAST(len(fields) AS INTEGER) AS n_fields FROM csv_split
