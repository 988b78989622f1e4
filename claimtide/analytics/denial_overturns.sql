WITH versions AS {{claim_versions}},
denials AS (
    SELECT *
    FROM versions
    WHERE status = 'denied'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at) = 1
),
outcomes AS (
    SELECT
        denials.provider_npi,
        bool_or(later.status = 'submitted') AS resubmitted,
        bool_or(later.status = 'paid') AS overturned,
        first(later.claim_amount ORDER BY later.received_at) FILTER (later.status = 'paid') AS paid
    FROM denials
    LEFT JOIN versions AS later
        ON later.claim_id = denials.claim_id AND later.received_at > denials.received_at
    WHERE denials.provider_npi IS NOT NULL
    GROUP BY denials.claim_id, denials.provider_npi
)
SELECT
    provider_npi,
    count(*) AS denied_claims,
    count(*) FILTER (resubmitted) AS resubmitted_claims,
    count(*) FILTER (overturned) AS overturned_claims,
    overturned_claims / denied_claims AS overturn_rate,
    sum(if(paid > 0 AND paid <= 10000000, paid, 0)) AS recovered_amount
FROM outcomes
GROUP BY provider_npi
