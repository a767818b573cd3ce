SELECT group_id,
       count(*) AS resolved,
       count(*) FILTER (hours <= 24) AS within_sla,
       100 * within_sla / resolved AS compliance_pct,
       avg(hours) AS avg_hours,
       median(hours) AS median_hours
FROM ticket_facts
WHERE status = 4
GROUP BY group_id
