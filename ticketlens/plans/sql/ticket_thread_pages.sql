WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY sent_at NULLS LAST, id) AS place
    FROM dated_messages
)
SELECT ticket_id, ceil(place / 100)::INT AS page_no,
       count(*)::INT AS message_count, min(sent_at) AS first_at, max(sent_at) AS last_at,
       list(message ORDER BY place) AS conversations
FROM numbered
GROUP BY ticket_id, page_no
