SELECT claim_id, _raw_diagnosis_codes, _raw_procedure_codes, diagnosis_codes, procedure_codes
FROM {{cleansed_events}}
