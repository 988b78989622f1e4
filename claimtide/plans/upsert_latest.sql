WITH written AS (
    SELECT * EXCLUDE (_failure_reasons, place, valid, old, action)
    FROM {{merge_actions}}
    WHERE action IN ('insert', 'update')
)
SELECT * FROM written
UNION ALL
SELECT * EXCLUDE (_silver_loaded_at) FROM silver_claims ANTI JOIN written USING (claim_id)
