-- One event per claim and time of receipt.
SELECT * EXCLUDE (place, _failure_reasons, valid)
FROM {{ranked_events}}
WHERE received_at IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY claim_id, received_at)
