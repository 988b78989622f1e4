WITH lookback AS (
    SELECT payer_id, dates.service_date_dt, member_id, claim_amount, status,
        dates.service_date_dt - claim.service_date_dt AS age
    FROM (SELECT DISTINCT payer_id, service_date_dt FROM silver_claims) AS dates
    JOIN silver_claims AS claim USING (payer_id)
    WHERE age BETWEEN 0 AND 34
)
SELECT
    payer_id,
    service_date_dt,
    count(*) FILTER (age = 0) AS claim_count,
    count(*) FILTER (age < 7) AS week_claims,
    count(DISTINCT member_id) FILTER (age < 7) AS week_members,
    sum(claim_amount) FILTER (age < 7) AS week_amount,
    avg((status = 'denied')::INT) FILTER (age < 7) AS week_denial_rate,
    avg((status = 'denied')::INT) FILTER (age >= 7) AS baseline_denial_rate
FROM lookback
GROUP BY ALL
