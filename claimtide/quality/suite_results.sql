-- Every expectation of both layers. `met` is null for a value that a rule does not evaluate.
WITH layers AS (
    SELECT 'bronze' AS layer, claim_id, member_id, claim_amount, payer_id, claim_type, status
    FROM bronze_claims
    UNION ALL
    SELECT 'silver', claim_id, member_id, claim_amount, payer_id, claim_type, status
    FROM silver_claims
),
checks (layer, rule, column_name, mostly, met) AS (
    SELECT layer, 'not_null', 'claim_id', 1, claim_id IS NOT NULL FROM layers
    UNION ALL
    SELECT layer, 'not_null', 'member_id', 1, member_id IS NOT NULL FROM layers
    UNION ALL
    SELECT layer, 'not_null', 'claim_amount', 1, claim_amount IS NOT NULL FROM layers
    UNION ALL
    SELECT layer, 'not_null', 'payer_id', 1, payer_id IS NOT NULL FROM layers
    UNION ALL
    SELECT layer, 'between', 'claim_amount', 0.999, claim_amount BETWEEN 0 AND 10000000 FROM layers
    UNION ALL
    SELECT
        layer, 'in_set', 'claim_type', 0.99,
        claim_type IN ('MEDICAL', 'PHARMACY', 'DENTAL', 'VISION', 'BEHAVIORAL', 'OTHER')
    FROM layers
    UNION ALL
    SELECT
        layer, 'in_set', 'status', 0.99,
        status IN ('submitted', 'adjusted', 'denied', 'paid', 'voided')
    FROM layers
    UNION ALL
    SELECT 'silver', 'unique', 'claim_id', 1, count(*) OVER (PARTITION BY claim_id) = 1
    FROM silver_claims
    UNION ALL
    SELECT 'silver', 'not_null', 'diagnosis_codes', 0.95, diagnosis_codes IS NOT NULL
    FROM silver_claims
)
SELECT
    layer,
    rule,
    column_name,
    count(met) AS evaluated_count,
    count(*) FILTER (NOT met) AS unexpected_count,
    coalesce(avg(met::INT), 1) AS success_ratio,
    mostly::DOUBLE AS mostly,
    success_ratio >= mostly AS success
FROM checks
GROUP BY layer, rule, column_name, mostly
UNION ALL
SELECT
    'silver', 'exists', wanted, NULL, NULL, NULL, NULL,
    wanted IN (SELECT column_name FROM (DESCRIBE silver_claims))
FROM (VALUES ('claim_month'), ('service_date_dt')) AS required (wanted)
