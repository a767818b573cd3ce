SELECT DISTINCT ON (id) * FROM saved_tickets ORDER BY id, fetched_at DESC
