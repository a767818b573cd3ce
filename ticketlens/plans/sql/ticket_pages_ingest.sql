WITH elements AS (
    SELECT page_id, unnest(range(1, size + 1))::INT AS position,
           unnest(json_extract(if(size > 0, body, '[]'), '$[*]')) AS e
    FROM page_sizes
),
fields AS (
    SELECT *,
           CASE WHEN regexp_full_match((e->'$.id')::VARCHAR, '-?[0-9]+|"[0-9]+"')
                THEN try_cast(e->>'$.id' AS BIGINT) END AS id,
           CASE WHEN json_type(e, '$.updated_at') = 'VARCHAR' THEN e->>'$.updated_at' END AS updated
    FROM elements
)
SELECT page_id, position, NULL AS problem, id,
       CASE WHEN json_type(e, '$.subject') = 'VARCHAR' THEN e->>'$.subject' END AS subject,
       CASE WHEN json_type(e, '$.status') LIKE '%BIGINT'
            THEN try_cast(e->>'$.status' AS INT) END AS status,
       CASE WHEN json_type(e, '$.requester_id') LIKE '%BIGINT'
            THEN try_cast(e->>'$.requester_id' AS BIGINT) END AS requester_id,
       instant(updated) AS updated_at,
       CASE json_type(e, '$.tags')
           WHEN 'VARCHAR' THEN e->>'$.tags'
           WHEN 'ARRAY' THEN coalesce(array_to_string(
               [t->>'$' FOR t IN json_extract(e, '$.tags[*]') IF json_type(t) = 'VARCHAR'], ', '
           ), '')
       END AS tags
FROM fields
WHERE id IS NOT NULL
UNION ALL BY NAME
SELECT page_id, position, 'bad_id' AS problem FROM fields WHERE id IS NULL
UNION ALL BY NAME
SELECT page_id, 0 AS position, 'bad_page' AS problem FROM page_sizes WHERE size IS NULL
