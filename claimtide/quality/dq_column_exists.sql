SELECT layer, column_name, (SELECT count(*) FROM silver_claims) AS total_records, success
FROM {{suite_results}}
WHERE rule = 'exists'
