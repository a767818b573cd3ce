SELECT * EXCLUDE (action) FROM tickets_upsert
