SELECT
    provider_npi,
    payer_id,
    claim_month,
    count(*) AS total_claims,
    count(DISTINCT member_id) AS unique_patients,
    sum(claim_amount) AS total_billed,
    avg(claim_amount) AS avg_claim_amount,
    quantile_disc(claim_amount, 0.5) AS median_claim_amount,
    count(*) FILTER (status = 'denied') AS denied_claims,
    count(*) FILTER (status = 'adjusted') AS adjusted_claims,
    avg((status = 'denied')::INT) AS denial_rate,
    avg((status = 'adjusted')::INT) AS adjustment_rate,
    'provider_scorecard' AS _gold_table
FROM silver_claims
WHERE provider_npi IS NOT NULL
GROUP BY ALL
