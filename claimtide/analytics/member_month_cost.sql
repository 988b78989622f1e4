WITH enrolment AS (
    SELECT DISTINCT member_id, payer_id, claim_month, true AS enrolled
    FROM {{usable_coverage}}
    JOIN (SELECT DISTINCT claim_month FROM silver_claims)
        ON start_date <= last_day(claim_month::DATE) AND claim_month::DATE <= last_day
)
SELECT
    payer_id,
    claim_month,
    count(DISTINCT member_id) FILTER (enrolled) AS enrolled_members,
    count(claim_id) FILTER (enrolled) AS claim_count,
    count(DISTINCT member_id) FILTER (enrolled AND claim_id IS NOT NULL) AS claiming_members,
    coalesce(sum(claim_amount) FILTER (enrolled), 0) AS total_spend,
    coalesce(sum(claim_amount) FILTER (enrolled IS NULL), 0) AS unenrolled_spend,
    total_spend / nullif(enrolled_members, 0) AS cost_per_member
FROM silver_claims
FULL JOIN enrolment USING (member_id, payer_id, claim_month)
GROUP BY payer_id, claim_month
