SELECT CAST(instant(created_at) AS DATE) AS created_date, count(DISTINCT id) AS ticket_count
FROM tickets
GROUP BY created_date
HAVING created_date IS NOT NULL
