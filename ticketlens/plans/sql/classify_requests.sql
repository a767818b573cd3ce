WITH calls AS (
    SELECT DISTINCT request_id, lower(endpoint) AS path, upper(method) AS verb FROM request_log
)
SELECT request_id,
       CASE WHEN path LIKE 'tickets%' AND verb = 'POST' THEN 'ticket_create'
            WHEN path LIKE 'tickets%' AND verb IN ('PUT', 'PATCH') THEN 'ticket_update'
            WHEN path LIKE 'tickets%/%' THEN 'ticket_get'
            WHEN path LIKE 'tickets%' THEN 'tickets_list'
            WHEN path LIKE 'contacts%/%' THEN 'contact_get'
            WHEN path LIKE 'contacts%' THEN 'contacts_list'
            WHEN path LIKE 'agents%' THEN 'agents_list'
            WHEN path LIKE 'surveys%' THEN 'satisfaction_ratings'
            ELSE 'other'
       END AS request_type,
       CASE WHEN request_type IN ('ticket_create', 'ticket_update') THEN 160
            WHEN request_type = 'ticket_get' THEN 50 ELSE 100 END AS minute_limit
FROM calls
