WITH newest_of_each_run AS (
    SELECT
        *,
        CASE
            WHEN _ingested_at < '2025-02-01 00:00:00+00' THEN 1
            WHEN _ingested_at < '2025-03-15 00:00:00+00' THEN 2
            ELSE 3
        END AS last_run
    FROM {{cleansed_events}}
    QUALIFY place = min(place) OVER (PARTITION BY claim_id, last_run)
)
SELECT
    claim_id, member_id, payer_id, provider_npi, claim_amount, received_at, status, claim_month,
    last_run
FROM (
    SELECT *, 0 AS last_run FROM silver_claims
    UNION ALL BY NAME
    SELECT * FROM newest_of_each_run WHERE valid
)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC NULLS LAST, last_run) = 1
