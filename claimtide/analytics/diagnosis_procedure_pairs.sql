WITH claims AS (SELECT * FROM {{coded_claims}} WHERE len(diagnoses) > 0 AND len(procedures) > 0),
diagnosed AS (
    SELECT *, count(*) OVER (PARTITION BY diagnosis_code) AS with_diagnosis
    FROM (SELECT claim_id, status, unnest(diagnoses) AS diagnosis_code FROM claims)
),
treated AS (
    SELECT *, count(*) OVER (PARTITION BY procedure_code) AS with_procedure
    FROM (SELECT claim_id, unnest(procedures) AS procedure_code FROM claims)
)
SELECT
    diagnosis_code,
    procedure_code,
    count(*) AS claim_count,
    count(*) / with_diagnosis AS confidence,
    confidence / (with_procedure / (SELECT count(*) FROM claims)) AS lift,
    avg((status = 'denied')::INT) AS denial_rate
FROM diagnosed
JOIN treated USING (claim_id)
GROUP BY diagnosis_code, procedure_code, with_diagnosis, with_procedure
HAVING claim_count >= 5
