SELECT
    claim_id,
    newest.received_at AS rejected_received_at,
    hidden.received_at AS valid_received_at,
    hidden.claim_amount AS valid_amount,
    hidden.status AS valid_status,
    CASE
        WHEN old.claim_id IS NULL THEN 'missing'
        WHEN hidden.received_at > coalesce(old.received_at, '-infinity') THEN 'behind'
        ELSE 'current'
    END AS silver_state
FROM {{merge_actions}} AS newest
JOIN {{ranked_events}} AS hidden USING (claim_id)
WHERE hidden.valid AND NOT newest.valid
QUALIFY hidden.place = min(hidden.place) OVER (PARTITION BY claim_id)
