WITH means AS (
    SELECT requester_id, avg(confidence) AS mean_score
    FROM ticket_facts
    WHERE requester_id IS NOT NULL
    GROUP BY requester_id
)
SELECT *,
       10 * (mean_score - min(mean_score) OVER ())
           / (max(mean_score) OVER () - min(mean_score) OVER () + 1e-6) AS satisfaction
FROM means
