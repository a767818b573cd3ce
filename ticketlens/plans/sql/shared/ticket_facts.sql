SELECT t.id, t.subject, t.status, t.priority, t.requester_id, t.responder_id, t.group_id, t.tags,
       CASE t.status
           WHEN 2 THEN 'Open' WHEN 3 THEN 'Pending' WHEN 4 THEN 'Resolved' WHEN 5 THEN 'Closed'
           WHEN 6 THEN 'Waiting on Customer' WHEN 7 THEN 'Waiting on Third Party'
           ELSE 'Unknown (' || coalesce(t.status::VARCHAR, 'null') || ')'
       END AS status_name,
       d.created_at, d.updated_at, d.created_date, d.response_hours AS hours,
       r.satisfaction_rating AS rating,
       s.sentiment_label,
       CASE WHEN s.sentiment_score BETWEEN 0 AND 1 THEN s.sentiment_score END AS confidence
FROM latest_tickets t
JOIN normalize_dates d ON d.id = t.id
JOIN merge_ratings r ON r.id = t.id
LEFT JOIN sentiment_labels s ON s.ticket_id = t.id
