WITH waits AS (
    SELECT
        payer_id,
        received_at::DATE AS opened_on,
        lead(received_at::DATE) OVER (PARTITION BY claim_id ORDER BY received_at) AS closed_on
    FROM {{claim_versions}}
    QUALIFY status = 'submitted'
),
dates AS (SELECT DISTINCT payer_id, unnest([opened_on, closed_on]) AS backlog_date FROM waits)
SELECT
    dates.payer_id,
    backlog_date,
    count(*) FILTER (opened_on = backlog_date) AS opened,
    count(*) FILTER (closed_on = backlog_date) AS closed,
    count(*) FILTER (closed_on IS NULL OR closed_on > backlog_date) AS pending
FROM dates
JOIN waits ON waits.payer_id IS NOT DISTINCT FROM dates.payer_id AND opened_on <= backlog_date
GROUP BY ALL
