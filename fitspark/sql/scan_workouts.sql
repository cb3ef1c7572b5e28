SELECT id, type, start_time, end_time, duration, location, distance_qty, distance_units, elevation_up_qty, elevation_up_units, energy_burned_qty, energy_burned_units, temperature_qty, temperature_units, humidity_qty, humidity_units, intensity_qty, intensity_units, metadata, created_at FROM workouts
