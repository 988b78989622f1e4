-- Every Bronze row with the expectations that it breaks.
SELECT
    *,
    list_filter(
        [
            if(claim_id IS NULL, 'not_null:claim_id', NULL),
            if(member_id IS NULL, 'not_null:member_id', NULL),
            if(claim_amount IS NULL, 'not_null:claim_amount', NULL),
            if(payer_id IS NULL, 'not_null:payer_id', NULL),
            if(claim_amount NOT BETWEEN 0 AND 10000000, 'between:claim_amount', NULL),
            if(
                claim_type
                    NOT IN ('MEDICAL', 'PHARMACY', 'DENTAL', 'VISION', 'BEHAVIORAL', 'OTHER'),
                'in_set:claim_type',
                NULL
            ),
            if(
                status NOT IN ('submitted', 'adjusted', 'denied', 'paid', 'voided'),
                'in_set:status',
                NULL
            ),
            if(
                count(received_at) OVER (PARTITION BY claim_id, received_at) > 1,
                'unique:version',
                NULL
            )
        ],
        lambda broken: broken IS NOT NULL
    ) AS failed_rules
FROM bronze_claims
