SELECT
    claim_type AS sent_type,
    CASE
        WHEN upper(trim(claim_type, ' '))
            IN ('MEDICAL', 'PHARMACY', 'DENTAL', 'VISION', 'BEHAVIORAL')
            THEN upper(trim(claim_type, ' '))
        ELSE 'OTHER'
    END AS claim_type,
    count(*) AS event_count
FROM bronze_claims
GROUP BY ALL
