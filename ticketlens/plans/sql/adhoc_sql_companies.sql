SELECT c.company_id,
       count(*) AS ticket_count,
       count(DISTINCT requester_id) AS requesters,
       count(*) FILTER (status = 4) AS resolved,
       avg(rating) AS csat,
       max(t.created_at) AS last_ticket_at
FROM ticket_facts t
LEFT JOIN contacts_load c ON c.id = t.requester_id
GROUP BY c.company_id
