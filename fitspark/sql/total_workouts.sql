SELECT count(*) AS workouts FROM workouts
