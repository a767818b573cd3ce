WITH candidates AS (
    SELECT 'saved' AS origin, * FROM saved_tickets
    UNION ALL BY NAME
    SELECT 'new' AS origin, * FROM latest_tickets ANTI JOIN saved_tickets USING (id)
),
flagged AS (
    SELECT *, coalesce(len(conversations) > 0, false) OR requester_email IS NOT NULL AS done
    FROM candidates
)
SELECT t.id, t.fetched_at, t.origin,
       CASE WHEN done THEN 'skipped' WHEN d.id IS NULL THEN 'no_details' ELSE 'applied' END
           AS action,
       t.status,
       coalesce(d.description, t.description) AS description,
       coalesce(d.description_text, t.description_text) AS description_text,
       len(coalesce(d.conversations, t.conversations))::INT AS conversation_count,
       if(d.requester IS NULL, t.requester_email, d.requester.email) AS requester_email,
       if(d.requester IS NULL, t.requester_name, d.requester.name) AS requester_name,
       if(d.requester IS NULL, t.requester_mobile, d.requester.mobile) AS requester_mobile,
       if(d.requester IS NULL, t.requester_phone, d.requester.phone) AS requester_phone
FROM flagged t
LEFT JOIN latest_details d ON d.id = if(done, NULL, t.id)
