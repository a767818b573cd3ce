SELECT id, subject, status_name, status, priority, created_at, sentiment_label
FROM ticket_facts
WHERE status IN (2, 3, 6) AND priority IN (3, 4)
