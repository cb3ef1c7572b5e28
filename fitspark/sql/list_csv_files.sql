SELECT file_name, path, modification_time, length FROM csv_files WHERE lower(file_name) LIKE '%.csv' AND length > 0
