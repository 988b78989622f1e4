WITH events AS {{ranked_events}},
failures AS (
    SELECT payer_id, reason, claim_id, count(*) AS failed, max(enqueued_at) AS last_failure
    FROM (SELECT *, unnest(_failure_reasons) AS reason FROM events)
    GROUP BY ALL
)
SELECT
    payer_id,
    reason,
    sum(failed)::BIGINT AS failed_rows,
    count(*) AS failed_claims,
    count(*) FILTER (
        EXISTS (
            SELECT 1
            FROM events
            WHERE valid AND events.claim_id = failures.claim_id AND enqueued_at > last_failure
        )
    ) AS repaired_claims
FROM failures
GROUP BY payer_id, reason
