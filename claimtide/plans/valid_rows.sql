SELECT * EXCLUDE (place, _failure_reasons, valid) FROM {{cleansed_events}} WHERE place = 1 AND valid
