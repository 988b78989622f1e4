SELECT text AS raw_body, enqueued_at, 'schema_validation_failure' AS _failure_reason
FROM {{decoded_messages}}
WHERE NOT accepted
