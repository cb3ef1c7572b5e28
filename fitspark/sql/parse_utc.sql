SELECT id, start_time, (CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(start_time, 1, 10) || ' ' || substr(start_time, 12, 8) || ' ' || CASE WHEN length(start_time) = 19 OR substr(start_time, 20, 1) = 'Z' THEN '+0000' WHEN substr(start_time, 20, 1) = ' ' THEN substr(start_time, 21, 5) ELSE substr(start_time, 20, 3) || substr(start_time, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END) AS start_ts FROM workouts
