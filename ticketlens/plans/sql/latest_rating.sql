WITH dated AS (
    SELECT a.ticket_id, id AS rating_id, instant(created_at) AS created_at,
           rating_value, rating_label, score, feedback,
           count(*) OVER (PARTITION BY a.ticket_id) AS answers
    FROM distinct_answers a
    JOIN ratings_labelled USING (id)
    WHERE a.ticket_id IS NOT NULL
)
SELECT DISTINCT ON (ticket_id) *
FROM dated
ORDER BY ticket_id, created_at DESC NULLS LAST, rating_id DESC
