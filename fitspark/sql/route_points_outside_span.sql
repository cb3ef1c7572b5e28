SELECT p.id, p.workout_id, p.point_ts, w.start_ts, w.end_ts
FROM (SELECT id, workout_id, (CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8) || ' ' || CASE WHEN length(timestamp) = 19 OR substr(timestamp, 20, 1) = 'Z' THEN '+0000' WHEN substr(timestamp, 20, 1) = ' ' THEN substr(timestamp, 21, 5) ELSE substr(timestamp, 20, 3) || substr(timestamp, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END) AS point_ts FROM route_points) p
JOIN (SELECT id, (CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(start_time, 1, 10) || ' ' || substr(start_time, 12, 8) || ' ' || CASE WHEN length(start_time) = 19 OR substr(start_time, 20, 1) = 'Z' THEN '+0000' WHEN substr(start_time, 20, 1) = ' ' THEN substr(start_time, 21, 5) ELSE substr(start_time, 20, 3) || substr(start_time, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END) AS start_ts, (CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(end_time, 1, 10) || ' ' || substr(end_time, 12, 8) || ' ' || CASE WHEN length(end_time) = 19 OR substr(end_time, 20, 1) = 'Z' THEN '+0000' WHEN substr(end_time, 20, 1) = ' ' THEN substr(end_time, 21, 5) ELSE substr(end_time, 20, 3) || substr(end_time, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END) AS end_ts FROM workouts WHERE id IS NOT NULL) w ON p.workout_id = w.id
WHERE p.point_ts IS NOT NULL AND w.start_ts IS NOT NULL AND w.end_ts IS NOT NULL AND (p.point_ts < w.start_ts OR p.point_ts > w.end_ts)
