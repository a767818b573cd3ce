SELECT (SELECT ces FROM kpis_by_scope WHERE scope = 'all') AS ces,
       count(DISTINCT requester_id) AS customers,
       count(DISTINCT requester_id) FILTER (status = 5) AS customers_reopened
FROM latest_tickets
