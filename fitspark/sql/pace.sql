SELECT id, duration, distance_qty, (CASE WHEN distance_qty = 0 THEN NULL ELSE (duration / 60.0) / distance_qty END) AS pace FROM workouts
