SELECT DISTINCT ON (id) *,
       instant(created_at) AS sent_at,
       struct_pack(id, user_id, incoming, body_text, created_at) AS message
FROM ticket_conversations
ORDER BY id, fetched_at DESC
