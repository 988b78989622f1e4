WITH cells AS (
    SELECT 'bronze' AS layer, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_claims)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'silver', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_claims)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
column_types AS (
    SELECT 'bronze' AS layer, column_name, column_type FROM (DESCRIBE bronze_claims)
    UNION ALL
    SELECT 'silver', column_name, column_type FROM (DESCRIBE silver_claims)
),
checks AS (
    SELECT
        rule_id,
        CASE
            WHEN rule_type = 'not_null' THEN cell IS NOT NULL
            WHEN cell IS NULL THEN NULL
            WHEN rule_type = 'between'
                THEN try_cast(cell AS DOUBLE)
                    BETWEEN coalesce(min_value, '-inf') AND coalesce(max_value, 'inf')
            WHEN rule_type = 'in_set' THEN coalesce(list_contains(value_set, cell), false)
            WHEN rule_type = 'unique' THEN count(*) OVER (PARTITION BY rule_id, cell) = 1
        END AS met
    FROM quality_rules
    JOIN column_types USING (layer, column_name)
    JOIN cells USING (layer, column_name)
    WHERE rule_type IN ('not_null', 'unique', 'exists')
        OR (rule_type, column_type) IN (('between', 'DOUBLE'), ('in_set', 'VARCHAR'))
),
counts AS (
    SELECT
        rule_id,
        count(met) AS evaluated_count,
        count(*) FILTER (NOT met) AS unexpected_count,
        coalesce(avg(met::INT), 1) AS success_ratio
    FROM checks
    GROUP BY rule_id
)
SELECT
    rule_id,
    evaluated_count,
    unexpected_count,
    success_ratio,
    coalesce(success_ratio >= coalesce(mostly, 1), false) AS success
FROM quality_rules
LEFT JOIN counts USING (rule_id)
