SELECT claim_id, service_date, service_date_dt, claim_month FROM {{cleansed_events}}
