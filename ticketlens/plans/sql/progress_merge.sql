WITH batch AS (SELECT e.*, t.status FROM enrich_tickets e JOIN latest_tickets t USING (id)),
taken AS (
    SELECT b.*, if(reason = 'not_saved', 'added', 'replaced') AS action
    FROM batch b
    JOIN pending_enrichment USING (id)
    WHERE reason = 'not_saved' OR len(conversations) > 0 OR requester_email IS NOT NULL
),
merged AS (
    SELECT * FROM taken
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM latest_saved ANTI JOIN taken USING (id)
)
SELECT id, action, status, description, description_text,
       len(conversations)::INT AS conversation_count,
       requester_email, requester_name, requester_mobile, requester_phone
FROM merged
