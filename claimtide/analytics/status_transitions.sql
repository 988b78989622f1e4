WITH stays AS (
    SELECT claim_id, status, received_at
    FROM {{claim_versions}}
    WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY claim_id ORDER BY received_at)
),
moves AS (
    SELECT
        claim_id,
        status AS from_status,
        lead(status) OVER history AS to_status,
        (epoch_us(lead(received_at) OVER history) - epoch_us(received_at)) / 3.6e9 AS hours
    FROM stays
    WINDOW history AS (PARTITION BY claim_id ORDER BY received_at)
)
SELECT
    from_status,
    to_status,
    count(*) AS transition_count,
    count(DISTINCT claim_id) AS claim_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
    avg(hours) AS mean_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
