SELECT id, subject, status, priority, requester_id, updated_at
FROM ticket_facts
WHERE updated_at >= TIMESTAMP '2024-10-01'
