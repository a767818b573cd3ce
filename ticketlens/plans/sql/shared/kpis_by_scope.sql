WITH scoped AS (
    SELECT 'all' AS scope, NULL::BIGINT AS member, * FROM ticket_facts
    UNION ALL SELECT 'group', group_id, * FROM ticket_facts
    UNION ALL SELECT 'month', epoch_us(date_trunc('month', created_at)), * FROM ticket_facts
),
customers AS (
    SELECT scope, member, count(*) AS n, count(*) FILTER (status = 5) AS r
    FROM scoped
    WHERE requester_id IS NOT NULL
    GROUP BY scope, member, requester_id
),
effort AS (
    SELECT scope, member,
           CASE WHEN max(r) > 0 THEN avg((r + n) / n) FILTER (r > 0) ELSE avg(n) / 10 END AS ces
    FROM customers
    GROUP BY ALL
)
SELECT s.scope, s.member, e.ces,
       count(*) AS ticket_count,
       count(rating) AS rated_tickets,
       avg(rating) AS csat,
       100 * avg((rating >= 4)::INT) AS nps_promoter_pct,
       100 * avg((rating <= 2)::INT) AS nps_detractor_pct,
       nps_promoter_pct - nps_detractor_pct AS nps,
       100 * avg(coalesce(hours <= 24, false)::INT) FILTER (status = 4) AS sla_compliance,
       avg(hours) FILTER (status = 4) AS avg_response_time
FROM scoped s
LEFT JOIN effort e ON e.scope = s.scope AND e.member IS NOT DISTINCT FROM s.member
GROUP BY s.scope, s.member, e.ces
