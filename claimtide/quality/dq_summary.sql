SELECT
    layer,
    CASE layer
        WHEN 'bronze' THEN (SELECT count(*) FROM bronze_claims)
        ELSE (SELECT count(*) FROM silver_claims)
    END AS total_records,
    count(*) FILTER (success) AS passed_expectations,
    count(*) FILTER (NOT success) AS failed_expectations,
    failed_expectations / count(*) AS failure_rate,
    list_sort(list_distinct(list(if(success, NULL, column_name)))) AS failed_columns
FROM {{suite_results}}
GROUP BY layer
