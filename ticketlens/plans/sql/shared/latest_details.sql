SELECT DISTINCT ON (id) * FROM ticket_details ORDER BY id, fetched_at DESC
