SELECT id, type, start_time, distance_qty, duration FROM workouts WHERE type = 'Outdoor Run'
