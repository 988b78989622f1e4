WITH claims AS (
    SELECT
        *,
        avg((status = 'denied')::INT) OVER peers AS p,
        avg(claim_amount) OVER peers AS peer_amount
    FROM silver_claims
    WINDOW peers AS (PARTITION BY payer_id, claim_type)
)
SELECT
    provider_npi,
    count(*) AS total_claims,
    count(*) FILTER (status = 'denied') AS denied_claims,
    sum(p) AS expected_denials,
    round((denied_claims - expected_denials) / nullif(sqrt(sum(p * (1 - p))), 0), 9) AS denial_z,
    sum(claim_amount) / sum(peer_amount) AS billing_ratio,
    coalesce(total_claims >= 30 AND denial_z > 3, false) AS is_outlier
FROM claims
WHERE provider_npi IS NOT NULL
GROUP BY provider_npi
