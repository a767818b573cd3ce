WITH elements AS (SELECT *, unnest(tags) AS element FROM ticket_facts),
pieces AS (SELECT *, unnest(string_split(element, ',')) AS piece FROM elements)
SELECT *, regexp_replace(piece, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS tag
FROM pieces
WHERE tag <> ''
