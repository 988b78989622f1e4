SELECT
    member_id,
    payer_id,
    claim_month,
    count(*) AS claim_count,
    sum(claim_amount) AS total_spend,
    count(DISTINCT claim_type) AS distinct_service_types,
    count(DISTINCT provider_npi) AS distinct_providers,
    count(*) FILTER (claim_type = 'PHARMACY') AS pharmacy_claim_count,
    count(*) FILTER (claim_type = 'MEDICAL') AS medical_claim_count,
    avg(claim_amount) AS avg_spend_per_claim,
    'member_monthly_utilization' AS _gold_table
FROM silver_claims
GROUP BY ALL
