WITH RECURSIVE visits AS (
    SELECT
        member_id,
        provider_npi,
        lag(provider_npi) OVER (PARTITION BY member_id ORDER BY service_date, claim_id) AS partner
    FROM silver_claims
    WHERE claim_type = 'MEDICAL' AND provider_npi IS NOT NULL
),
links AS (
    SELECT provider_npi, partner
    FROM (FROM visits UNION SELECT member_id, partner, provider_npi FROM visits)
    WHERE provider_npi <> partner
    GROUP BY ALL
    HAVING count(*) >= 3
),
reachable (provider_npi, reached) AS (
    SELECT provider_npi, provider_npi FROM visits
    UNION
    SELECT reachable.provider_npi, partner FROM reachable JOIN links ON links.provider_npi = reached
)
SELECT
    provider_npi,
    min(reached) AS network_id,
    count(*) AS network_size,
    (SELECT count(*) FROM links WHERE links.provider_npi = reachable.provider_npi) AS link_count
FROM reachable
GROUP BY provider_npi
