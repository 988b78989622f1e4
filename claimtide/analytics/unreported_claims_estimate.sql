WITH cells AS (
    SELECT *, date_diff('month', claim_month::DATE, latest)::INT AS age_months
    FROM {{claim_lag_triangle}}, (SELECT max(received_at)::DATE AS latest FROM silver_claims)
    WHERE age_months >= 0
),
factors AS (
    SELECT
        payer_id,
        d,
        sum(lag_amount) FILTER (lag_months <= d + 1) / sum(lag_amount) FILTER (lag_months <= d)
            AS factor
    FROM cells
    JOIN range(12) AS lags (d) ON age_months > d
    GROUP BY ALL
),
reported AS (
    SELECT payer_id, claim_month, age_months, sum(lag_amount) AS reported_amount
    FROM cells
    GROUP BY ALL
)
SELECT
    reported.*,
    coalesce(product(factor), 1) AS development_factor,
    reported_amount * coalesce(product(factor), 1) AS ultimate_amount
FROM reported
LEFT JOIN factors ON factors.payer_id = reported.payer_id AND d >= age_months
GROUP BY reported.payer_id, claim_month, age_months, reported_amount
