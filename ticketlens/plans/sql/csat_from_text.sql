WITH scored AS (
    SELECT satisfaction_rating AS rating_text, lower(satisfaction_rating) AS low,
           CASE WHEN low LIKE '%good%' OR low LIKE '%satisfied%' THEN 5
                WHEN low LIKE '%bad%' THEN 1
                WHEN regexp_full_match(low, '[0-9]+') THEN
                    CASE WHEN try_cast(low AS INT) BETWEEN 1 AND 5 THEN low::INT END
                WHEN low LIKE '%excellent%' OR low LIKE '%great%' THEN 5
                WHEN low LIKE '%poor%' OR low LIKE '%terrible%' THEN 1
           END AS score
    FROM latest_tickets
    WHERE satisfaction_rating IS NOT NULL
)
SELECT rating_text, count(*) AS ticket_count, score, (SELECT avg(score) FROM scored) AS csat
FROM scored
GROUP BY rating_text, score
