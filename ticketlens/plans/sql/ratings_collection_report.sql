SELECT rating_label,
       count(*) AS answers,
       100 * count(*) / (SELECT count(*) FROM ratings_labelled) AS pct,
       (SELECT count(*) FROM ratings_labelled) AS total_answers,
       (SELECT count(DISTINCT ticket_id) FROM ratings_labelled) AS rated_tickets
FROM ratings_labelled
WHERE rating_label IS NOT NULL
GROUP BY rating_label
