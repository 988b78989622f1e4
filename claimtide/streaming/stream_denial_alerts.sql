WITH decisions AS (
    SELECT DISTINCT claim_id, payer_id, received_at, status
    FROM bronze_claims
    WHERE status IN ('paid', 'denied') AND payer_id IS NOT NULL AND received_at IS NOT NULL
),
placed AS (
    SELECT *, date_trunc('day', received_at) - to_days(unnest([0, 1, 2])) AS window_start
    FROM decisions
)
SELECT
    payer_id,
    window_start,
    window_start + INTERVAL 3 DAY AS window_end,
    count(*) AS decision_count,
    count(*) FILTER (status = 'denied') AS denied_count,
    denied_count / decision_count AS denial_rate,
    decision_count >= 20 AND 10 * denied_count >= 3 * decision_count AS alert
FROM placed
GROUP BY payer_id, window_start
