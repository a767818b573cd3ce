WITH counts AS (
    SELECT date_trunc('month', created_date)::DATE AS month, tag, count(*) AS complaints
    FROM ticket_tags
    WHERE created_date IS NOT NULL
    GROUP BY ALL
)
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY complaints DESC, tag)::INT AS position,
       tag, complaints
FROM counts
QUALIFY position <= 10
