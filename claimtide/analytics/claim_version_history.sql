WITH changes AS (
    SELECT *
    FROM {{claim_versions}}
    QUALIFY (member_id, payer_id, claim_amount, service_date, status) IS DISTINCT FROM
        lag((member_id, payer_id, claim_amount, service_date, status))
            OVER (PARTITION BY claim_id ORDER BY received_at)
)
SELECT
    claim_id,
    row_number() OVER history AS version_number,
    member_id,
    payer_id,
    claim_amount,
    service_date,
    status,
    received_at AS valid_from,
    lead(received_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY claim_id ORDER BY received_at)
