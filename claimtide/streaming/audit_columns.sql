SELECT
    message_id,
    enqueued_at,
    TIMESTAMPTZ '2025-05-15 00:00:00+00' AS _ingested_at,
    DATE '2025-05-15' AS ingest_date,
    'event_hubs' AS _source
FROM {{decoded_messages}}
WHERE accepted
