SELECT t.id, d.id IS NOT NULL AS has_details, t.subject, t.requester_id,
       coalesce(d.description, t.description) AS description, d.description_text, d.conversations,
       d.requester.email AS requester_email, d.requester.name AS requester_name,
       d.requester.mobile AS requester_mobile, d.requester.phone AS requester_phone
FROM latest_tickets t
LEFT JOIN latest_details d ON d.id = t.id
