SELECT 'tickets' AS entity, count(*) AS rows_received, count(DISTINCT id) AS rows_landed,
       (SELECT count(*) FROM enrich_tickets
        WHERE len(conversations) > 0 OR requester_email IS NOT NULL) AS rows_augmented
FROM tickets
UNION ALL SELECT 'contacts', count(*), count(DISTINCT id), 0 FROM contacts
UNION ALL SELECT 'agents', count(*), count(DISTINCT id), 0 FROM agents
UNION ALL
SELECT 'satisfaction_ratings', count(*), count(DISTINCT id),
       (SELECT count(rating_label) FROM ratings_labelled)
FROM satisfaction_ratings
