SELECT
    claim_id,
    action,
    old.status AS old_status,
    if(written, status, old.status) AS new_status,
    old.claim_amount AS old_amount,
    if(written, claim_amount, old.claim_amount) AS new_amount,
    old.claim_month AS old_month,
    if(written, claim_month, old.claim_month) AS new_month
FROM (SELECT *, action IN ('insert', 'update') AS written FROM {{merge_actions}})
