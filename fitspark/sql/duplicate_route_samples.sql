SELECT min(id) AS first_id, workout_id, timestamp, count(*) AS copies, list_sort(list(id))[2:] AS extra_ids
FROM route_points WHERE workout_id IS NOT NULL
GROUP BY workout_id, timestamp, latitude, longitude, altitude, speed, speed_accuracy, course, course_accuracy, horizontal_accuracy, vertical_accuracy
HAVING count(*) >= 2
