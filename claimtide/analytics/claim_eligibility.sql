WITH matches AS (
    SELECT
        claim_id,
        record.payer_id,
        record.payer_id = claim.payer_id AS own,
        service_date_dt BETWEEN start_date AND last_day AS covers,
        service_date_dt - end_date AS lapsed
    FROM silver_claims AS claim
    LEFT JOIN {{usable_coverage}} AS record USING (member_id)
)
SELECT
    claim_id,
    CASE
        WHEN bool_or(own AND covers) THEN 'covered'
        WHEN bool_or(covers) THEN 'other_payer'
        WHEN bool_or(own) THEN 'outside_dates'
        ELSE 'not_enrolled'
    END AS eligibility,
    min(payer_id) FILTER (covers AND NOT own) AS other_payer_id,
    if(eligibility = 'covered', NULL, min(lapsed) FILTER (own AND lapsed > 0))::INT
        AS days_since_end
FROM matches
GROUP BY claim_id
