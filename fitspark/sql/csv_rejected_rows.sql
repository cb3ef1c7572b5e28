WITH new_files AS (
  SELECT file_name, modification_time FROM csv_files
  WHERE lower(file_name) LIKE '%.csv' AND length > 0 AND file_name NOT IN (SELECT filename FROM processed_files)
)
SELECT r.file_name, r.name, r.start_time, r.end_time, r.activeEnergyBurned, r.duration, r.distance
FROM csv_rows r JOIN new_files f USING (file_name)
WHERE NOT (coalesce(length(trim(r.name)) > 0, false) AND (CASE WHEN regexp_full_match(r.start_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(r.start_time, 1, 10) || ' ' || substr(r.start_time, 12, 8) || ' ' || CASE WHEN length(r.start_time) = 19 OR substr(r.start_time, 20, 1) = 'Z' THEN '+0000' WHEN substr(r.start_time, 20, 1) = ' ' THEN substr(r.start_time, 21, 5) ELSE substr(r.start_time, 20, 3) || substr(r.start_time, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END) IS NOT NULL AND (CASE WHEN regexp_full_match(r.end_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(r.end_time, 1, 10) || ' ' || substr(r.end_time, 12, 8) || ' ' || CASE WHEN length(r.end_time) = 19 OR substr(r.end_time, 20, 1) = 'Z' THEN '+0000' WHEN substr(r.end_time, 20, 1) = ' ' THEN substr(r.end_time, 21, 5) ELSE substr(r.end_time, 20, 3) || substr(r.end_time, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END) IS NOT NULL)
