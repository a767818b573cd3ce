SELECT member AS group_id, ticket_count, rated_tickets, csat, nps, ces
FROM kpis_by_scope
WHERE scope = 'group'
