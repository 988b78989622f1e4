WITH cells AS (
    SELECT *
    FROM (
        SELECT
            claim_id, received_at, payer_id AS payer, member_id, payer_id, provider_npi, claim_type,
            (claim_amount + 0)::VARCHAR AS claim_amount, service_date::VARCHAR AS service_date,
            diagnosis_codes, procedure_codes, status
        FROM {{claim_versions}}
    ) UNPIVOT INCLUDE NULLS (
        now FOR field_name IN (COLUMNS(* EXCLUDE (claim_id, received_at, payer)))
    )
),
pairs AS (
    SELECT payer, field_name, now, lag(now) OVER history AS was
    FROM cells
    WINDOW history AS (PARTITION BY claim_id, field_name ORDER BY received_at)
    QUALIFY row_number() OVER history > 1
)
SELECT
    payer AS payer_id,
    field_name,
    count(*) AS pair_count,
    count(*) FILTER (was <> now) AS changed,
    count(*) FILTER (was IS NULL AND now IS NOT NULL) AS filled,
    count(*) FILTER (was IS NOT NULL AND now IS NULL) AS cleared
FROM pairs
GROUP BY ALL
