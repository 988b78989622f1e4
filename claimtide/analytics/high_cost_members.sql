WITH members AS (
    SELECT
        payer_id,
        year(service_date_dt)::INT AS service_year,
        member_id,
        count(*) AS claim_count,
        round(sum(claim_amount::DECIMAL(18, 8)), 2)::DOUBLE AS total_spend
    FROM silver_claims
    GROUP BY ALL
)
SELECT
    payer_id,
    service_year,
    member_id,
    row_number() OVER ranking AS spend_rank,
    claim_count,
    total_spend,
    total_spend / sum(total_spend) OVER book AS spend_share,
    sum(total_spend) OVER ranking / sum(total_spend) OVER book AS cumulative_share
FROM members
WINDOW
    book AS (PARTITION BY payer_id, service_year),
    ranking AS (PARTITION BY payer_id, service_year ORDER BY total_spend DESC, member_id)
QUALIFY spend_rank <= ceil(count(*) OVER book / 20)
