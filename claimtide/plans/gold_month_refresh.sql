WITH affected AS (
    SELECT unnest([claim_month, coalesce(old.claim_month, claim_month)])
    FROM {{merge_actions}}
    WHERE action IN ('insert', 'update')
)
SELECT
    member_id,
    payer_id,
    claim_month,
    count(*) AS claim_count,
    sum(claim_amount) AS total_spend,
    claim_month IN (FROM affected) AS refreshed
FROM {{upsert_latest}}
GROUP BY member_id, payer_id, claim_month
