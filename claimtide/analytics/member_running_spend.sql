SELECT
    claim_id,
    member_id,
    payer_id,
    year(service_date_dt)::INT AS service_year,
    row_number() OVER account AS claim_number,
    sum(claim_amount) OVER account AS spend_to_date,
    (service_date_dt - lag(service_date_dt) OVER account)::INT AS days_since_previous
FROM silver_claims
WHERE status NOT IN ('denied', 'voided')
WINDOW account AS (
    PARTITION BY member_id, payer_id, year(service_date_dt) ORDER BY service_date, claim_id
)
