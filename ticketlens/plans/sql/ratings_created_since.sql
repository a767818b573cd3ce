WITH dated AS (
    SELECT id, a.ticket_id, user_id, instant(created_at) AS created_at,
           rating_value, rating_label, feedback
    FROM distinct_answers a
    JOIN ratings_labelled USING (id)
)
SELECT * FROM dated WHERE created_at >= TIMESTAMP '2024-07-01'
