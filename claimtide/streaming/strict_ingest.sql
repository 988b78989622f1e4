WITH faults AS (
    SELECT
        message_id,
        accepted,
        list_filter(
            [
                if(claim_amount IS NULL, 'claim_amount', NULL),
                if(service_date IS NULL, 'service_date', NULL),
                if(received_at IS NULL, 'received_at', NULL)
            ],
            lambda field: accepted AND (document ->> field) IS NOT NULL
        ) AS mistyped_fields
    FROM {{decoded_messages}}
)
SELECT
    message_id,
    if(accepted AND len(mistyped_fields) = 0, 'bronze', 'dead_letter') AS sink,
    CASE
        WHEN NOT accepted THEN 'schema_validation_failure'
        WHEN len(mistyped_fields) > 0 THEN 'mistyped_field'
    END AS failure_reason,
    mistyped_fields
FROM faults
