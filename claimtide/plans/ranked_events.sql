-- Every Bronze row with its place among its claim's events, 1 being the one that counts, and with
-- the validation rules that it breaks.
SELECT
    *,
    row_number() OVER (
        PARTITION BY claim_id
        ORDER BY
            received_at DESC NULLS LAST, enqueued_at, member_id, payer_id NULLS FIRST,
            provider_npi NULLS FIRST, claim_type NULLS FIRST, claim_amount NULLS FIRST,
            service_date NULLS FIRST, diagnosis_codes NULLS FIRST, procedure_codes NULLS FIRST,
            status NULLS FIRST, _ingested_at, _source
    ) AS place,
    list_filter(
        [
            if(claim_id IS NULL, 'null:claim_id', NULL),
            if(member_id IS NULL, 'null:member_id', NULL),
            if(payer_id IS NULL, 'null:payer_id', NULL),
            if(claim_amount IS NULL, 'null:claim_amount', NULL),
            if(service_date IS NULL, 'null:service_date', NULL),
            if(status IS NULL, 'null:status', NULL),
            if(claim_amount <= 0, 'invalid:claim_amount_not_positive', NULL),
            if(claim_amount > 10000000, 'suspect:claim_amount_exceeds_10M', NULL)
        ],
        lambda reason: reason IS NOT NULL
    ) AS _failure_reasons,
    len(_failure_reasons) = 0 AS valid
FROM bronze_claims
