SELECT claim_id, received_at, enqueued_at, _failure_reasons FROM {{ranked_events}}
