SELECT
    event._ingested_at::DATE AS ingest_date,
    event.payer_id,
    CASE
        WHEN event.received_at IS DISTINCT FROM kept.received_at THEN 'superseded'
        WHEN event.place > 1 THEN 'duplicate'
        WHEN action = 'quarantine' THEN 'quarantined'
        WHEN action = 'insert' THEN 'inserted'
        WHEN action = 'update' THEN 'updated'
        ELSE 'stale'
    END AS outcome,
    count(*) AS row_count,
    sum(if(event.claim_amount > 0 AND event.claim_amount <= 10000000, event.claim_amount, 0))
        AS total_amount
FROM {{ranked_events}} AS event
JOIN {{merge_actions}} AS kept USING (claim_id)
GROUP BY ALL
