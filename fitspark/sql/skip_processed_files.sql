SELECT file_name, modification_time FROM csv_files
WHERE lower(file_name) LIKE '%.csv' AND length > 0 AND file_name NOT IN (SELECT filename FROM processed_files)
