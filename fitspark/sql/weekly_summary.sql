SELECT CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week_start, type, distance_units,
  count(*) AS workouts, sum(distance_qty) AS total_distance, sum(duration) AS total_duration,
  CASE WHEN sum(CASE WHEN duration IS NOT NULL AND distance_qty IS NOT NULL THEN distance_qty END) <> 0 THEN
    (sum(CASE WHEN duration IS NOT NULL AND distance_qty IS NOT NULL THEN duration END) / 60.0)
    / sum(CASE WHEN duration IS NOT NULL AND distance_qty IS NOT NULL THEN distance_qty END) END AS pace
FROM (SELECT *, (CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(start_time, 1, 10) || ' ' || substr(start_time, 12, 8) || ' ' || CASE WHEN length(start_time) = 19 OR substr(start_time, 20, 1) = 'Z' THEN '+0000' WHEN substr(start_time, 20, 1) = ' ' THEN substr(start_time, 21, 5) ELSE substr(start_time, 20, 3) || substr(start_time, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END) AS ts FROM workouts) w WHERE ts IS NOT NULL
GROUP BY ALL
