SELECT id, 'not_enriched' AS reason
FROM latest_saved
WHERE coalesce(len(conversations), 0) = 0 AND requester_email IS NULL
UNION ALL
SELECT id, 'not_saved' FROM latest_tickets ANTI JOIN saved_tickets USING (id)
