-- Each message with its typed claim fields, and whether ingest accepts it.
WITH times AS (
    SELECT
        *,
        list_transform(
            [document -> '$.service_date', document -> '$.received_at'],
            lambda sent: CASE
                WHEN json_type(sent) IN ('BIGINT', 'UBIGINT') THEN to_timestamp(sent::BIGINT)
                WHEN regexp_matches(sent ->> '$', '^\d{4}-\d\d-\d\d')
                    THEN try_cast(sent ->> '$' AS TIMESTAMPTZ)
            END
        ) AS instants
    FROM {{message_objects}}
),
fields AS (
    SELECT
        message_id,
        document ->> '$.claim_id' AS claim_id,
        document ->> '$.member_id' AS member_id,
        document ->> '$.payer_id' AS payer_id,
        document ->> '$.provider_npi' AS provider_npi,
        document ->> '$.claim_type' AS claim_type,
        CASE
            WHEN json_type(document, '$.claim_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (document ->> '$.claim_amount')::DOUBLE
        END AS claim_amount,
        instants[1] AS service_date,
        instants[2] AS received_at,
        document ->> '$.diagnosis_codes' AS diagnosis_codes,
        document ->> '$.procedure_codes' AS procedure_codes,
        document ->> '$.status' AS status,
        enqueued_at,
        body,
        text,
        document
    FROM times
)
SELECT *, claim_id IS NOT NULL AND member_id IS NOT NULL AS accepted FROM fields
