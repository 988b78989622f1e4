SELECT
    claim_id, member_id, payer_id, provider_npi, claim_type, claim_amount, service_date,
    received_at, status, enqueued_at, claim_month
FROM (
    SELECT * FROM silver_claims
    UNION ALL BY NAME
    SELECT * FROM {{cleansed_events}} WHERE valid
)
QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY
        received_at DESC NULLS LAST, enqueued_at, member_id, payer_id, provider_npi NULLS FIRST,
        claim_type, claim_amount, service_date, status
) = 1
