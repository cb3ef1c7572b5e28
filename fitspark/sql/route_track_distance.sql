SELECT workout_id, count(*) AS points_used, sum(coalesce(
  2 * 6371008.8 * asin(sqrt(pow(sin((radians(latitude) - radians(plat)) / 2), 2)
    + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2))), 0)) AS track_m
FROM (SELECT workout_id, latitude, longitude,
    lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM (SELECT *, (CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8) || ' ' || CASE WHEN length(timestamp) = 19 OR substr(timestamp, 20, 1) = 'Z' THEN '+0000' WHEN substr(timestamp, 20, 1) = ' ' THEN substr(timestamp, 21, 5) ELSE substr(timestamp, 20, 3) || substr(timestamp, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END) AS ts FROM route_points) r
  WHERE workout_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY workout_id ORDER BY ts, id)) x
GROUP BY workout_id
