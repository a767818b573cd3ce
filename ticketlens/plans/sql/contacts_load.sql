SELECT DISTINCT ON (id) id, name, email, phone, company_id,
       instant(created_at) AS created_at, instant(updated_at) AS updated_at,
       CASE WHEN tags IS NOT NULL THEN coalesce(array_to_string(tags, ', '), '') END AS tags,
       to_json(custom_fields)::VARCHAR AS custom_fields
FROM contacts
ORDER BY id, fetched_at DESC
