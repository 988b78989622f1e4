WITH offered AS (
    SELECT *, if(_ingested_at < '2025-04-30 00:00:00+00', 1, 2) AS run
    FROM {{cleansed_events}}
    QUALIFY place = min(place) OVER (PARTITION BY claim_id, run)
),
versions AS (
    SELECT *, 0 AS run FROM silver_claims
    UNION ALL BY NAME
    SELECT * FROM offered WHERE valid
),
-- Silver as it stood after each run.
states AS (
    SELECT *
    FROM versions JOIN (VALUES (0), (1), (2)) AS runs (after_run) ON run <= after_run
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_id, after_run ORDER BY received_at DESC NULLS LAST, run
    )
),
changed AS (
    SELECT claim_month, min(written.run) AS first_change, max(written.run) AS last_change
    FROM states
    JOIN (SELECT claim_id, run FROM states WHERE run = after_run AND run > 0) AS written
        ON written.claim_id = states.claim_id AND written.run - after_run IN (0, 1)
    GROUP BY claim_month
),
gold (gold_table, as_of) AS (
    VALUES ('claims_daily_summary', 2), ('member_monthly_utilization', 2), ('provider_scorecard', 1)
)
SELECT
    gold_table,
    claim_month,
    payer_id,
    CASE gold_table
        WHEN 'claims_daily_summary' THEN count(DISTINCT (claim_type, service_date_dt))
        WHEN 'member_monthly_utilization' THEN count(DISTINCT member_id)
        ELSE count(DISTINCT provider_npi)
    END AS row_count,
    count(*) AS claim_count,
    sum(claim_amount) AS total_amount,
    CASE
        WHEN min(first_change) <= as_of
            THEN if(gold_table = 'claims_daily_summary', max(last_change), as_of)
        ELSE 0
    END AS refreshed_after_run
FROM states
JOIN gold ON after_run = as_of AND (gold_table <> 'provider_scorecard' OR provider_npi IS NOT NULL)
LEFT JOIN changed USING (claim_month)
GROUP BY gold_table, as_of, claim_month, payer_id
