SELECT
    _ingested_at::DATE AS ingest_date,
    rule,
    column_name,
    count(*) FILTER (evaluated) AS evaluated_count,
    count(*) FILTER (list_contains(failed_rules, rule || ':' || column_name)) AS unexpected_count,
    evaluated_count - unexpected_count >= mostly * evaluated_count AS success
FROM {{checked_events}}, LATERAL (
    VALUES
        ('not_null', 'claim_id', 1, true),
        ('not_null', 'member_id', 1, true),
        ('not_null', 'claim_amount', 1, true),
        ('not_null', 'payer_id', 1, true),
        ('between', 'claim_amount', 0.999, claim_amount IS NOT NULL),
        ('in_set', 'claim_type', 0.99, claim_type IS NOT NULL),
        ('in_set', 'status', 0.99, status IS NOT NULL)
) AS rules (rule, column_name, mostly, evaluated)
GROUP BY ingest_date, rule, column_name, mostly
