WITH current_versions AS (
    SELECT *
    FROM {{decoded_messages}}
    WHERE accepted
        AND payer_id IS NOT NULL AND service_date IS NOT NULL AND status IS NOT NULL
        AND claim_amount > 0 AND claim_amount <= 10000000
    QUALIFY row_number() OVER (
        PARTITION BY claim_id ORDER BY received_at DESC NULLS LAST, enqueued_at, message_id
    ) = 1
)
SELECT
    payer_id,
    date_trunc('month', service_date) AS claim_month,
    count(*) AS claim_count,
    sum(claim_amount) AS total_claim_amount,
    count(*) FILTER (status = 'denied') AS denied_count
FROM current_versions
GROUP BY ALL
