SELECT DISTINCT ON (page_id) *,
       CASE WHEN http_status = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)::INT END
       END AS size
FROM ticket_pages
