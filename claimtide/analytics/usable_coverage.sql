-- The distinct eligibility records that make sense, with `last_day` infinite where they are open.
SELECT DISTINCT *, coalesce(end_date, 'infinity') AS last_day
FROM member_coverage
WHERE payer_id IS NOT NULL AND start_date <= last_day
