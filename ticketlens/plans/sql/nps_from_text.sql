WITH classed AS (
    SELECT satisfaction_rating AS rating_text, lower(satisfaction_rating) AS low,
           CASE WHEN regexp_full_match(low, '[0-9]+') THEN
                    CASE WHEN low::DOUBLE >= 4 THEN 'promoter'
                         WHEN low::DOUBLE = 3 THEN 'passive' ELSE 'detractor' END
                WHEN regexp_matches(low, 'good|satisfied|excellent|great') THEN 'promoter'
                WHEN regexp_matches(low, 'bad|poor|terrible') THEN 'detractor'
           END AS category
    FROM latest_tickets
    WHERE satisfaction_rating IS NOT NULL
)
SELECT rating_text, count(*) AS ticket_count, category,
       (SELECT 100 * avg((category = 'promoter')::INT - (category = 'detractor')::INT)
        FROM classed) AS nps
FROM classed
GROUP BY rating_text, category
