SELECT DISTINCT ON (id) * EXCLUDE (fetched_at)
FROM enrichment_attempts
ORDER BY id, fetched_at DESC
