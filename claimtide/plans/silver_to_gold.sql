WITH gold (gold_table, claim_month, payer_id, claims, amount, denied) AS (
    SELECT _gold_table, claim_month, payer_id, claim_count, total_claim_amount, denied_count
    FROM {{claims_daily_summary}}
    UNION ALL
    SELECT _gold_table, claim_month, payer_id, claim_count, total_spend, NULL
    FROM {{member_monthly_utilization}}
    UNION ALL
    SELECT _gold_table, claim_month, payer_id, total_claims, total_billed, denied_claims
    FROM {{provider_scorecard}}
)
SELECT
    gold_table,
    claim_month,
    payer_id,
    count(*) AS row_count,
    sum(claims)::BIGINT AS claim_count,
    sum(amount) AS total_amount,
    sum(denied)::BIGINT AS denied_count
FROM gold
GROUP BY ALL
