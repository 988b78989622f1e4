WITH priced AS (
    SELECT claim_id, procedures[1] AS procedure_code, claim_amount
    FROM {{coded_claims}}
    WHERE len(procedures) = 1
),
prices AS (
    SELECT
        procedure_code,
        count(*) AS peer_claims,
        quantile_disc(claim_amount, 0.25) AS q1_amount,
        quantile_disc(claim_amount, 0.5) AS median_amount,
        quantile_disc(claim_amount, 0.75) AS q3_amount
    FROM priced
    GROUP BY procedure_code
)
SELECT
    *,
    peer_claims >= 20 AND claim_amount - (q3_amount + 3 * (q3_amount - q1_amount)) > 0.005
        AS is_outlier
FROM priced
JOIN prices USING (procedure_code)
