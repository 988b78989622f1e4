-- The ranked events in Silver's shape.
SELECT
    claim_id,
    member_id,
    payer_id,
    provider_npi,
    CASE
        WHEN upper(trim(claim_type, ' '))
            IN ('MEDICAL', 'PHARMACY', 'DENTAL', 'VISION', 'BEHAVIORAL')
            THEN upper(trim(claim_type, ' '))
        ELSE 'OTHER'
    END AS claim_type,
    claim_amount,
    service_date,
    received_at,
    diagnosis_codes AS _raw_diagnosis_codes,
    procedure_codes AS _raw_procedure_codes,
    status,
    enqueued_at,
    _ingested_at,
    _source,
    list_filter(diagnoses, lambda code, i: list_position(diagnoses, code) = i) AS diagnosis_codes,
    list_filter(procedures, lambda code, i: list_position(procedures, code) = i) AS procedure_codes,
    service_date::DATE AS service_date_dt,
    date_trunc('month', service_date) AS claim_month,
    _failure_reasons,
    place,
    valid
FROM (
    SELECT
        *,
        split(trim(diagnosis_codes, ' '), '|') AS diagnoses,
        split(trim(procedure_codes, ' '), '|') AS procedures
    FROM {{ranked_events}}
)
