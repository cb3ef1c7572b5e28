SELECT row_num, coalesce(id, '') AS id, coalesce(type, '') AS type, coalesce(start_time, '') AS start_time, coalesce(end_time, '') AS end_time, coalesce(duration, '') AS duration, coalesce(location, '') AS location, coalesce(distance_qty, '') AS distance_qty, coalesce(distance_units, '') AS distance_units, coalesce(elevation_up_qty, '') AS elevation_up_qty, coalesce(elevation_up_units, '') AS elevation_up_units, coalesce(energy_burned_qty, '') AS energy_burned_qty, coalesce(energy_burned_units, '') AS energy_burned_units, coalesce(temperature_qty, '') AS temperature_qty, coalesce(temperature_units, '') AS temperature_units, coalesce(humidity_qty, '') AS humidity_qty, coalesce(humidity_units, '') AS humidity_units, coalesce(intensity_qty, '') AS intensity_qty, coalesce(intensity_units, '') AS intensity_units, coalesce(metadata, '') AS metadata, coalesce(created_at, '') AS created_at FROM sheet_rows
