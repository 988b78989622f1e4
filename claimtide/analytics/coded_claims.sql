-- Silver with each claim's distinct, trimmed and upper-cased codes.
SELECT
    *,
    list_distinct(list_transform(diagnosis_codes, lambda c: nullif(upper(trim(c, ' ')), '')))
        AS diagnoses,
    list_distinct(list_transform(procedure_codes, lambda c: nullif(upper(trim(c, ' ')), '')))
        AS procedures
FROM silver_claims
