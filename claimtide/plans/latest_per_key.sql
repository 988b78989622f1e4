SELECT * EXCLUDE (place, _failure_reasons, valid) FROM {{ranked_events}} WHERE place = 1
