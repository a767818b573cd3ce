SELECT status_name, status,
       count(*) AS ticket_count,
       100 * count(*) / sum(count(*)) OVER () AS pct,
       row_number() OVER (ORDER BY count(*) DESC, status_name)::INT AS position
FROM ticket_facts
GROUP BY status_name, status
