SELECT
    payer_id,
    claim_type,
    service_date_dt,
    claim_month,
    count(*) AS claim_count,
    count(DISTINCT member_id) AS unique_members,
    sum(claim_amount) AS total_claim_amount,
    max(max(if(_silver_loaded_at < '2024-12-01 00:00:00+00', 1, 2)))
        OVER (PARTITION BY claim_month, payer_id, claim_type) AS written_by_run
FROM silver_claims
GROUP BY payer_id, claim_type, service_date_dt, claim_month
