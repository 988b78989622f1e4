-- Each claim's newest event, its stored row as `old`, and what a refine run does with the two.
SELECT
    event.*,
    old,
    CASE
        WHEN NOT valid THEN 'quarantine'
        WHEN old.claim_id IS NULL THEN 'insert'
        WHEN event.received_at > coalesce(old.received_at, '-infinity') THEN 'update'
        ELSE 'ignore'
    END AS action
FROM {{cleansed_events}} AS event
LEFT JOIN silver_claims AS old ON old.claim_id = event.claim_id
WHERE place = 1
