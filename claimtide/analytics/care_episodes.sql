WITH gaps AS (
    SELECT
        *,
        service_date_dt - lag(service_date_dt)
            OVER (PARTITION BY member_id ORDER BY service_date_dt) AS gap
    FROM silver_claims
    WHERE status <> 'voided'
),
numbered AS (
    SELECT
        *,
        1 + count(*) FILTER (gap > 30) OVER (PARTITION BY member_id ORDER BY service_date_dt)
            AS episode_number
    FROM gaps
)
SELECT
    member_id,
    episode_number,
    min(service_date_dt) AS start_date,
    max(service_date_dt) AS end_date,
    count(*) AS claim_count,
    count(DISTINCT provider_npi) AS provider_count,
    sum(claim_amount) AS total_amount
FROM numbered
GROUP BY ALL
