SELECT * EXCLUDE (place, valid) FROM {{cleansed_events}} WHERE place = 1 AND NOT valid
