SELECT DISTINCT u.id, u.fetched_at, d.id IS NOT NULL AS has_details, u.status,
       coalesce(d.description, u.description) AS description, d.description_text,
       len(d.conversations)::INT AS conversation_count,
       d.requester.email AS requester_email, d.requester.name AS requester_name,
       d.requester.mobile AS requester_mobile, d.requester.phone AS requester_phone
FROM ticket_updates u
LEFT JOIN latest_details d ON d.id = u.id
