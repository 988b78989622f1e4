SELECT * EXCLUDE (body, text, document, accepted) FROM {{decoded_messages}}
