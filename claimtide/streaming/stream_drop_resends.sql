SELECT DISTINCT * EXCLUDE (enqueued_at, _ingested_at, _source) FROM bronze_claims
