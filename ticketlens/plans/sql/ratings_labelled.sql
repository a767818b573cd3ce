WITH codes (code, label, score) AS (
    VALUES (103, 'Extremely Happy', 5), (102, 'Very Happy', 5), (101, 'Happy', 4),
           (100, 'Neutral', 3), (-101, 'Unhappy', 2), (-102, 'Very Unhappy', 1),
           (-103, 'Extremely Unhappy', 1), (1, 'Happy', 4), (2, 'Neutral', 3), (3, 'Unhappy', 2)
),
coded AS (SELECT id, ticket_id, ratings['default_question'] AS rating_value FROM distinct_answers)
SELECT coded.*, coalesce(label, 'Unknown (' || rating_value || ')') AS rating_label, score
FROM coded
LEFT JOIN codes ON code = rating_value
