WITH entries AS (
    SELECT 'distribution' AS dataset, 'all' AS bucket, sentiment_label AS label FROM ticket_facts
    UNION ALL
    SELECT 'daily', created_date::VARCHAR, sentiment_label FROM ticket_facts
    UNION ALL
    SELECT 'histogram', if(confidence = 1, 19, floor(20 * confidence)::INT)::VARCHAR, 'all'
    FROM ticket_facts
)
SELECT dataset, bucket, label,
       count(*) AS ticket_count,
       100 * count(*) / (SELECT count(*) FROM ticket_facts) AS pct
FROM entries
WHERE bucket IS NOT NULL AND label IS NOT NULL
GROUP BY dataset, bucket, label
