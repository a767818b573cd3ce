SELECT coalesce(a.id, t.responder_id) AS agent_id, a.name,
       count(t.id) AS ticket_count,
       count(*) FILTER (status = 4) AS resolved,
       count(*) FILTER (sentiment_label = 'negative') AS negative_tickets,
       100 * count(*) FILTER (status = 4 AND hours <= 24) / nullif(resolved, 0) AS compliance_pct,
       avg(rating) AS csat
FROM agents a
FULL JOIN ticket_facts t ON t.responder_id = a.id
WHERE agent_id IS NOT NULL
GROUP BY agent_id, a.name
