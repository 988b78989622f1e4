WITH codes AS (
    SELECT *, unnest(diagnoses) AS diagnosis_code
    FROM (
        SELECT *, count(*) OVER (PARTITION BY payer_id, claim_month) AS all_claims
        FROM {{coded_claims}}
    )
)
SELECT
    payer_id,
    claim_month,
    row_number() OVER (
        PARTITION BY payer_id, claim_month ORDER BY count(*) DESC, diagnosis_code
    )::INT AS code_rank,
    diagnosis_code,
    count(*) AS claim_count,
    count(DISTINCT member_id) AS unique_members,
    sum(claim_amount) AS total_amount,
    count(*) / all_claims AS claim_share
FROM codes
GROUP BY payer_id, claim_month, diagnosis_code, all_claims
QUALIFY code_rank <= 10
