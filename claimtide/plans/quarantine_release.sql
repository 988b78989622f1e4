WITH events AS {{cleansed_events}},
offered AS (
    SELECT *, 2 AS run FROM events WHERE place = 1
    UNION ALL
    SELECT *, 1
    FROM events
    WHERE _ingested_at < '2025-03-01 00:00:00+00'
    QUALIFY place = min(place) OVER (PARTITION BY claim_id)
),
passing AS (
    SELECT * REPLACE (3 AS run)
    FROM offered
    WHERE NOT valid AND claim_amount BETWEEN 0 AND 50000000
        AND payer_id IS NOT NULL AND service_date IS NOT NULL AND status IS NOT NULL
)
SELECT * EXCLUDE (_silver_loaded_at, _failure_reasons, place, valid, run), run = 3 AS released
FROM (
    SELECT *, 0 AS run FROM silver_claims
    UNION ALL BY NAME
    SELECT * FROM offered WHERE valid
    UNION ALL BY NAME
    SELECT * FROM passing
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY claim_id
    ORDER BY
        received_at DESC NULLS LAST, run, enqueued_at, member_id, payer_id,
        provider_npi NULLS FIRST, claim_type, claim_amount, service_date,
        _raw_diagnosis_codes NULLS FIRST, _raw_procedure_codes NULLS FIRST, status, _ingested_at,
        _source
)
