SELECT ticket_id, count(*)::INT AS message_count, min(sent_at) AS first_at, max(sent_at) AS last_at,
       list(message ORDER BY sent_at NULLS LAST, id) AS conversations
FROM dated_messages
GROUP BY ticket_id
