SELECT
    payer_id,
    claim_type,
    service_date_dt,
    claim_month,
    count(*) AS claim_count,
    count(DISTINCT member_id) AS unique_members,
    sum(claim_amount) AS total_claim_amount,
    avg(claim_amount) AS avg_claim_amount,
    quantile_disc(claim_amount, 0.5) AS median_claim_amount,
    quantile_disc(claim_amount, 0.95) AS p95_claim_amount,
    count(*) FILTER (status = 'denied') AS denied_count,
    avg((status = 'denied')::INT) AS denial_rate,
    'claims_daily_summary' AS _gold_table
FROM silver_claims
GROUP BY ALL
