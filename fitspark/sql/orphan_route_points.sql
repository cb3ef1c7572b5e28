SELECT workout_id, count(*) AS points, min(id) AS first_id, max(id) AS last_id
FROM route_points WHERE workout_id IS NOT NULL AND workout_id NOT IN (SELECT id FROM workouts WHERE id IS NOT NULL)
GROUP BY workout_id
