WITH submissions AS (
    SELECT claim_id, payer_id, received_at AS submitted_at
    FROM bronze_claims
    WHERE status = 'submitted' AND received_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at, payer_id NULLS LAST) = 1
),
waits AS (
    SELECT
        *,
        (
            SELECT min(epoch_us(received_at) - epoch_us(submitted_at)) / 3.6e9
            FROM bronze_claims AS decision
            WHERE decision.claim_id = submissions.claim_id
                AND status IN ('paid', 'denied')
                AND received_at >= submitted_at
        ) AS hours
    FROM submissions
)
SELECT
    payer_id,
    date_trunc('month', submitted_at) AS submitted_month,
    count(*) AS submitted_claims,
    count(hours) AS decided_claims,
    avg(hours) AS mean_hours,
    quantile_disc(hours, 0.5) AS median_hours,
    quantile_disc(hours, 0.95) AS p95_hours
FROM waits
GROUP BY ALL
