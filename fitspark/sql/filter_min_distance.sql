SELECT id, distance_qty, distance_units FROM workouts WHERE distance_qty > 1 AND NOT isnan(distance_qty)
