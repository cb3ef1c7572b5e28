WITH runs AS (SELECT id, (CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(start_time, 1, 10) || ' ' || substr(start_time, 12, 8) || ' ' || CASE WHEN length(start_time) = 19 OR substr(start_time, 20, 1) = 'Z' THEN '+0000' WHEN substr(start_time, 20, 1) = ' ' THEN substr(start_time, 21, 5) ELSE substr(start_time, 20, 3) || substr(start_time, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END) AS start_ts, distance_qty, (CASE WHEN distance_qty = 0 THEN NULL ELSE (duration / 60.0) / distance_qty END) AS pace
  FROM workouts
  WHERE type = 'Outdoor Run' AND distance_qty > 1 AND NOT isnan(distance_qty)
    AND (CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(start_time, 1, 10) || ' ' || substr(start_time, 12, 8) || ' ' || CASE WHEN length(start_time) = 19 OR substr(start_time, 20, 1) = 'Z' THEN '+0000' WHEN substr(start_time, 20, 1) = ' ' THEN substr(start_time, 21, 5) ELSE substr(start_time, 20, 3) || substr(start_time, 24, 2) END, '%Y-%m-%d %H:%M:%S %z') END) >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 12 MONTH),
ranked AS (
  SELECT p.probe_id, r.id, r.start_ts, r.distance_qty, r.pace,
    row_number() OVER (PARTITION BY p.probe_id ORDER BY abs(epoch_us(r.start_ts) - epoch_us(p.probe_time)), r.start_ts DESC, r.id ASC NULLS LAST, r.distance_qty ASC) AS rn
  FROM probes p JOIN runs r ON p.probe_time IS NOT NULL)
SELECT p.probe_id, k.id AS run_id, CASE WHEN k.start_ts IS NOT NULL THEN ('Date: ' || strftime(k.start_ts, '%Y-%m-%d') || chr(10) || 'Distance: ' || printf('%.2f', k.distance_qty) || ' mi' || chr(10) || 'Pace: ' || coalesce(printf('%.2f', k.pace), 'nan') || ' min/mi') END AS label
FROM probes p LEFT JOIN ranked k ON k.probe_id = p.probe_id AND k.rn = 1
