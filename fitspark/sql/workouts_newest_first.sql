SELECT row_number() OVER (ORDER BY start_time DESC NULLS LAST, id ASC NULLS LAST) AS pos, id, start_time FROM workouts
