SELECT
    claim_id, member_id, payer_id, claim_type, claim_amount, received_at, status, enqueued_at,
    failed_rules
FROM {{checked_events}}
WHERE len(failed_rules) > 0
