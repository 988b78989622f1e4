WITH claims AS (
    SELECT
        *,
        list_sort(list_distinct([nullif(trim(code, ' '), '') FOR code IN procedure_codes]))
            AS procedures
    FROM silver_claims
    WHERE provider_npi IS NOT NULL AND status NOT IN ('voided', 'denied')
)
SELECT
    first(claim_id ORDER BY received_at NULLS LAST, claim_id) AS first_claim_id,
    member_id,
    provider_npi,
    service_date_dt,
    procedures,
    count(*) AS claim_count,
    count(DISTINCT payer_id) AS payer_count,
    sum(claim_amount) AS total_amount,
    sum(claim_amount) - first(claim_amount ORDER BY received_at NULLS LAST, claim_id)
        AS excess_amount
FROM claims
WHERE len(procedures) > 0
GROUP BY ALL
HAVING claim_count > 1
