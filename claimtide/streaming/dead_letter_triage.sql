WITH messages AS {{decoded_messages}},
members AS (
    SELECT claim_id, member_id FROM messages WHERE accepted
    UNION
    SELECT claim_id, member_id FROM bronze_claims
)
SELECT
    message_id,
    CASE
        WHEN coalesce(text, '') = '' THEN 'empty'
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
        WHEN claim_id IS NULL AND member_id IS NULL THEN 'no_ids'
        WHEN claim_id IS NULL THEN 'no_claim_id'
        ELSE 'no_member_id'
    END AS cause,
    claim_id,
    EXISTS (
        SELECT 1
        FROM messages AS later
        WHERE later.accepted
            AND later.claim_id = letter.claim_id
            AND later.enqueued_at > letter.enqueued_at
    ) AS arrived_later,
    (
        SELECT if(count(*) = 1, min(member_id), NULL)
        FROM members
        WHERE members.claim_id = letter.claim_id
    ) AS suggested_member_id
FROM messages AS letter
WHERE NOT accepted
