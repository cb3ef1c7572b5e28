SELECT id, start_ts, distance_qty,
  sum(distance_qty) OVER (ORDER BY start_ts, id NULLS LAST, distance_qty ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_distance
FROM (SELECT id, (CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(start_time, 1, 10) || ' ' || substr(start_time, 12, 8) || ' ' || CASE WHEN length(start_time) = 19 OR substr(start_time, 20, 1) = 'Z' THEN '+0000' WHEN substr(start_time, 20, 1) = ' ' THEN substr(start_time, 21, 5) ELSE substr(start_time, 20, 3) || substr(start_time, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END) AS start_ts, distance_qty, (CASE WHEN distance_qty = 0 THEN NULL ELSE (duration / 60.0) / distance_qty END) AS pace
  FROM workouts
  WHERE type = 'Outdoor Run' AND distance_qty > 1 AND NOT isnan(distance_qty)
    AND (CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(start_time, 1, 10) || ' ' || substr(start_time, 12, 8) || ' ' || CASE WHEN length(start_time) = 19 OR substr(start_time, 20, 1) = 'Z' THEN '+0000' WHEN substr(start_time, 20, 1) = ' ' THEN substr(start_time, 21, 5) ELSE substr(start_time, 20, 3) || substr(start_time, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END) >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 12 MONTH) s
