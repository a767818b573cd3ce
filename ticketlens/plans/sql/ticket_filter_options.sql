SELECT 'status' AS filter_name, status_name AS label,
       CASE WHEN status BETWEEN 2 AND 7 THEN status END AS code,
       row_number() OVER (ORDER BY status_name)::INT AS position
FROM ticket_facts
GROUP BY status, status_name
UNION ALL
SELECT 'priority', priority::VARCHAR, priority, row_number() OVER (ORDER BY priority)::INT
FROM ticket_facts
WHERE priority IS NOT NULL
GROUP BY priority
