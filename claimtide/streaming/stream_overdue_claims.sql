WITH waits AS (
    SELECT DISTINCT
        claim_id,
        received_at AS submitted_at,
        received_at + INTERVAL 720 HOUR AS due_at,
        (
            SELECT min(answer.received_at)
            FROM bronze_claims AS answer
            WHERE answer.claim_id = submission.claim_id
                AND answer.received_at >= submission.received_at
                AND answer.status IN ('paid', 'denied', 'voided')
        ) AS answered_at
    FROM bronze_claims AS submission
    WHERE status = 'submitted'
)
SELECT *
FROM waits
WHERE (answered_at IS NULL OR answered_at > due_at)
    AND due_at < (SELECT max(received_at) FROM bronze_claims)
