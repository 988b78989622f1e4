WITH letters AS (
    SELECT message_id, enqueued_at, document, json_keys(document) AS names
    FROM {{decoded_messages}}
    WHERE NOT accepted
),
attempts AS (
    SELECT *, 1 AS attempt, 'array' AS repair, document -> '$[0]' AS event
    FROM letters
    WHERE json_array_length(document) = 1
    UNION ALL
    SELECT *, 2, 'envelope', (document -> '$.*')[1] FROM letters WHERE len(names) = 1
    UNION ALL
    SELECT *, 3, 'key_case', (SELECT json_group_object(lower(key), value) FROM json_each(document))
    FROM letters
    WHERE len(names) > 0 AND list_unique(list_transform(names, lambda n: lower(n))) = len(names)
)
SELECT
    message_id,
    repair,
    event ->> '$.claim_id' AS claim_id,
    event ->> '$.member_id' AS member_id,
    event ->> '$.payer_id' AS payer_id,
    CASE
        WHEN json_type(event, '$.claim_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (event ->> '$.claim_amount')::DOUBLE
    END AS claim_amount,
    event ->> '$.status' AS status,
    enqueued_at
FROM attempts
WHERE claim_id IS NOT NULL AND member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY attempt) = 1
