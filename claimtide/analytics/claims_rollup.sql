SELECT
    grouping(payer_id, claim_type, claim_month)::INT AS rollup_level,
    payer_id,
    claim_type,
    claim_month,
    count(*) AS claim_count,
    count(DISTINCT member_id) AS unique_members,
    count(DISTINCT provider_npi) AS unique_providers,
    sum(claim_amount) AS total_claim_amount,
    avg((status = 'denied')::INT) AS denial_rate
FROM silver_claims
GROUP BY CUBE (payer_id, claim_type, claim_month)
