WITH before AS (SELECT claim_id, payer_id, claim_month, claim_amount AS was FROM silver_claims),
after AS (SELECT claim_id, payer_id, claim_month, claim_amount AS now FROM {{upsert_latest}}),
paired AS (
    SELECT *, claim_id IN (SELECT claim_id FROM silver_claims) AS known
    FROM before
    FULL JOIN after USING (claim_id, payer_id, claim_month)
)
SELECT
    payer_id,
    claim_month,
    count(was) AS claims_before,
    count(*) FILTER (NOT known) AS claims_added,
    count(*) FILTER (known AND was IS NULL) AS claims_moved_in,
    count(*) FILTER (now IS NULL) AS claims_moved_out,
    count(now) AS claims_after,
    coalesce(sum(was), 0) AS amount_before,
    coalesce(sum(now), 0) AS amount_after
FROM paired
GROUP BY ALL
