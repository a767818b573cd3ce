WITH versions AS (
    SELECT *, instant(updated_at) AS changed_at, 0 AS is_update FROM latest_tickets
    UNION ALL
    SELECT *, instant(updated_at), 1 FROM ticket_updates
)
SELECT DISTINCT ON (id) id,
       CASE WHEN id NOT IN (SELECT id FROM tickets) THEN 'inserted'
            WHEN is_update = 1 THEN 'updated' ELSE 'kept' END AS action,
       subject, description, status, priority, responder_id, changed_at AS updated_at, fetched_at
FROM versions
ORDER BY id, changed_at DESC NULLS LAST, fetched_at DESC, is_update DESC
