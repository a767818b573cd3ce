WITH card AS (
    SELECT count(*)::DOUBLE AS total,
           (count(*) FILTER (status = 4))::DOUBLE AS resolved,
           avg(rating) AS csat,
           100 * avg((rating >= 4)::INT - (rating <= 2)::INT) AS nps
    FROM ticket_facts
    HAVING total > 0
)
SELECT 'card' AS dataset, label, value
FROM card UNPIVOT INCLUDE NULLS (value FOR label IN (total, resolved, csat, nps))
UNION ALL
SELECT 'status', status_name, count(*) FROM ticket_facts GROUP BY ALL
UNION ALL
SELECT 'priority', priority::VARCHAR, count(*) FROM ticket_facts
WHERE priority IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'daily', created_date::VARCHAR, count(*) FROM ticket_facts
WHERE created_date IS NOT NULL GROUP BY ALL
