SELECT DISTINCT ON (id) * FROM tickets ORDER BY id, fetched_at DESC
