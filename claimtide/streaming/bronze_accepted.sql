SELECT * EXCLUDE (message_id, body, text, document, accepted), 'event_hubs' AS _source
FROM {{decoded_messages}}
WHERE accepted
