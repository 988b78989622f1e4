SELECT
    payer_id,
    claim_month,
    greatest(date_diff('month', claim_month::DATE, received_at::DATE), 0)::INT AS lag_months,
    count(*) AS claim_count,
    sum(claim_amount) AS lag_amount,
    sum(lag_amount) OVER (PARTITION BY payer_id, claim_month ORDER BY lag_months)
        AS cumulative_amount,
    cumulative_amount / sum(lag_amount) OVER (PARTITION BY payer_id, claim_month) AS reported_share
FROM silver_claims
WHERE received_at IS NOT NULL
GROUP BY payer_id, claim_month, lag_months
