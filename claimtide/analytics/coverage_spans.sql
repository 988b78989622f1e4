WITH records AS {{usable_coverage}},
starts AS (
    SELECT DISTINCT member_id, payer_id, start_date AS span_start
    FROM records AS this
    WHERE NOT EXISTS (
        SELECT 1
        FROM records AS other
        WHERE (other.member_id, other.payer_id) = (this.member_id, this.payer_id)
            AND this.start_date - 1 BETWEEN other.start_date AND other.last_day
    )
),
spans AS (
    SELECT
        starts.*,
        nullif(max(last_day), 'infinity') AS span_end,
        count(*) AS record_count
    FROM records
    ASOF JOIN starts
        ON records.member_id = starts.member_id
            AND records.payer_id = starts.payer_id
            AND start_date >= span_start
    GROUP BY ALL
)
SELECT
    *,
    (span_start - lag(span_end) OVER (PARTITION BY member_id, payer_id ORDER BY span_start))::INT
        - 1 AS gap_days
FROM spans
