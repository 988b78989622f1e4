SELECT
    member.key AS json_key,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS message_count,
    min(enqueued_at) AS first_seen,
    max(enqueued_at) AS last_seen,
    member.key IN (
        'claim_id', 'member_id', 'payer_id', 'provider_npi', 'claim_type', 'claim_amount',
        'service_date', 'received_at', 'diagnosis_codes', 'procedure_codes', 'status'
    ) AS declared
FROM {{message_objects}}, json_each(document) AS member
WHERE json_type(document) = 'OBJECT'
GROUP BY ALL
