-- Each message's text, and that text as JSON where it is well-formed.
SELECT
    message_id,
    enqueued_at,
    body,
    text,
    CASE WHEN json_valid(text) THEN text::JSON END AS document
FROM (SELECT *, decode(body) AS text FROM claim_messages)
