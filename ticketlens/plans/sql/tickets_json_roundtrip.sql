SELECT id, fetched_at, subject, description, created_at, requester_email,
       len(tags)::INT AS tag_count,
       cardinality(custom_fields)::INT AS field_count,
       len(conversations)::INT AS conversation_count,
       conversations[-1].body_text AS last_message
FROM saved_tickets
