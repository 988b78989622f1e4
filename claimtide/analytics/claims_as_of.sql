WITH month_ends AS (
    SELECT DISTINCT date_trunc('month', _ingested_at) + INTERVAL 1 MONTH AS as_of FROM bronze_claims
),
newest AS (
    SELECT *
    FROM month_ends
    JOIN {{ranked_events}} ON _ingested_at < as_of
    QUALIFY place = min(place) OVER (PARTITION BY as_of, claim_id)
)
SELECT
    as_of,
    payer_id,
    count(*) AS claim_count,
    sum(claim_amount) AS total_amount,
    count(*) FILTER (status = 'denied') AS denied_count,
    count(*) FILTER (status = 'submitted') AS pending_count
FROM newest
WHERE valid
GROUP BY ALL
