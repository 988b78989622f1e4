WITH loads (layer, enqueued_at, loaded_at) AS (
    SELECT 'bronze', enqueued_at, _ingested_at FROM bronze_claims
    UNION ALL
    SELECT 'silver', enqueued_at, _silver_loaded_at FROM silver_claims
)
SELECT
    layer,
    enqueued_at::DATE AS enqueued_date,
    count(*) AS row_count,
    count(*) FILTER (latency >= 1800) AS late_rows,
    avg(latency) AS mean_seconds,
    max(latency) AS max_seconds,
    quantile_disc(latency, 0.5) AS median_seconds,
    quantile_disc(latency, 0.95) AS p95_seconds
FROM (SELECT *, (epoch_us(loaded_at) - epoch_us(enqueued_at)) / 1e6 AS latency FROM loads)
GROUP BY ALL
