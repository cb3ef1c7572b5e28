SELECT workout_id, count(*) AS points, min((CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8) || ' ' || CASE WHEN length(timestamp) = 19 OR substr(timestamp, 20, 1) = 'Z' THEN '+0000' WHEN substr(timestamp, 20, 1) = ' ' THEN substr(timestamp, 21, 5) ELSE substr(timestamp, 20, 3) || substr(timestamp, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END)) AS first_ts, max((CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8) || ' ' || CASE WHEN length(timestamp) = 19 OR substr(timestamp, 20, 1) = 'Z' THEN '+0000' WHEN substr(timestamp, 20, 1) = ' ' THEN substr(timestamp, 21, 5) ELSE substr(timestamp, 20, 3) || substr(timestamp, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END)) AS last_ts,
  min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lon, max(longitude) AS max_lon,
  avg(CASE WHEN speed >= 0 THEN speed END) AS avg_speed
FROM route_points WHERE workout_id IS NOT NULL GROUP BY workout_id
