WITH rules (table_name, column_name, max_length) AS (
    VALUES ('tickets', 'subject', 500), ('tickets', 'type', 50), ('tickets', 'tags', 500),
           ('tickets', 'satisfaction_rating', 50),
           ('contacts', 'name', 200), ('contacts', 'email', 200), ('contacts', 'phone', 50),
           ('contacts', 'tags', 500), ('agents', 'name', 200), ('agents', 'email', 200),
           ('tickets', 'created_at', NULL), ('tickets', 'updated_at', NULL),
           ('tickets', 'due_by', NULL), ('tickets', 'fr_due_by', NULL),
           ('contacts', 'created_at', NULL), ('contacts', 'updated_at', NULL),
           ('agents', 'created_at', NULL), ('agents', 'updated_at', NULL)
),
records AS (
    SELECT 'tickets' AS table_name, * REPLACE (array_to_string(tags, ', ') AS tags) FROM tickets
    UNION ALL BY NAME
    SELECT 'contacts' AS table_name, * REPLACE (array_to_string(tags, ', ') AS tags) FROM contacts
    UNION ALL BY NAME
    SELECT 'agents' AS table_name, * FROM agents
),
cells AS (
    SELECT table_name, column_name, cell, instant(cell) AS parsed
    FROM records UNPIVOT (cell FOR column_name IN (
        subject, type, tags, satisfaction_rating, name, email, phone,
        created_at, updated_at, due_by, fr_due_by
    ))
),
sizes AS (
    SELECT table_name, count(id) AS rows_checked, count(DISTINCT id) AS ids
    FROM (SELECT DISTINCT table_name FROM rules)
    LEFT JOIN records USING (table_name)
    GROUP BY table_name
)
SELECT table_name, 'id' AS column_name, 'repeated_key' AS rule,
       rows_checked - ids AS violations, rows_checked
FROM sizes
UNION ALL
SELECT table_name, column_name, if(max_length IS NULL, 'bad_time', 'too_long'),
       count(*) FILTER (
           if(max_length IS NULL, cell <> '' AND parsed IS NULL, length(cell) > max_length)
       ),
       rows_checked
FROM rules
JOIN sizes USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, max_length, rows_checked
