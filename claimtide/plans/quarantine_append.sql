WITH events AS {{ranked_events}},
newest AS (
    SELECT * FROM events WHERE place = 1
    UNION ALL
    SELECT *
    FROM events
    WHERE _ingested_at < '2025-03-01 00:00:00+00'
    QUALIFY place = min(place) OVER (PARTITION BY claim_id)
)
SELECT
    claim_id, member_id, payer_id, claim_amount, service_date, received_at, status, enqueued_at,
    _failure_reasons
FROM (SELECT DISTINCT * EXCLUDE (_ingested_at, _source, place) FROM newest WHERE NOT valid)
