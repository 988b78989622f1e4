SELECT
    enqueued_at::DATE AS enqueued_date,
    count(*) FILTER (accepted) AS accepted,
    count(*) FILTER (NOT accepted) AS dead_letters
FROM {{decoded_messages}}
GROUP BY enqueued_date
