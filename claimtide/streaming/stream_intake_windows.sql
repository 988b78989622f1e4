SELECT
    date_trunc('hour', enqueued_at) AS window_start,
    date_trunc('hour', enqueued_at) + INTERVAL 1 HOUR AS window_end,
    count(*) AS message_count,
    count(*) FILTER (NOT accepted) AS dead_letters,
    avg((NOT accepted)::INT) AS dead_letter_rate,
    sum(coalesce(octet_length(body), 0))::BIGINT AS total_bytes,
    max(coalesce(octet_length(body), 0)) AS max_bytes
FROM {{decoded_messages}}
GROUP BY ALL
