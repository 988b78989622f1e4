WITH all_events AS (
    SELECT * FROM bronze_claims
    UNION ALL BY NAME
    SELECT * FROM {{bronze_accepted}}
)
SELECT
    payer_id,
    claim_type,
    service_date_dt,
    claim_month,
    count(*) AS claim_count,
    count(DISTINCT member_id) AS unique_members,
    sum(claim_amount) AS total_claim_amount,
    count(*) FILTER (status = 'denied') AS denied_count
FROM (WITH bronze_claims AS (FROM all_events) FROM {{upsert_latest}})
GROUP BY ALL
