SELECT workout_id, sum(CASE WHEN d > 0 THEN d ELSE 0 END) AS gain_m, sum(CASE WHEN d < 0 THEN -d ELSE 0 END) AS loss_m
FROM (SELECT workout_id, altitude - lag(altitude) OVER (PARTITION BY workout_id ORDER BY ts, id) AS d
  FROM (SELECT *, (CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8) || ' ' || CASE WHEN length(timestamp) = 19 OR substr(timestamp, 20, 1) = 'Z' THEN '+0000' WHEN substr(timestamp, 20, 1) = ' ' THEN substr(timestamp, 21, 5) ELSE substr(timestamp, 20, 3) || substr(timestamp, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END) AS ts FROM route_points) r
  WHERE workout_id IS NOT NULL AND altitude IS NOT NULL AND ts IS NOT NULL) x
GROUP BY workout_id
