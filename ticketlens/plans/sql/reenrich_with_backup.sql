SELECT * EXCLUDE (origin) FROM enrichment_attempts WHERE origin = 'saved'
