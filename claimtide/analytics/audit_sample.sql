SELECT
    claim_id,
    payer_id,
    claim_type,
    claim_amount,
    row_number() OVER (
        PARTITION BY payer_id, claim_type ORDER BY sha256('audit1:' || claim_id), claim_id
    )::INT AS draw_number,
    count(*) OVER (PARTITION BY payer_id, claim_type) AS stratum_claims,
    stratum_claims / least(stratum_claims, 30) AS weight
FROM silver_claims
WHERE status = 'paid'
QUALIFY draw_number <= 30
