SELECT (SELECT count(*) FROM latest_tickets) AS listed,
       count(*) AS saved,
       count(*) FILTER (conversations IS NOT NULL OR requester_email IS NOT NULL)
           AS enriched_lenient,
       count(*) FILTER (len(conversations) > 0 OR requester_email IS NOT NULL) AS enriched_strict,
       (SELECT count(*) FROM latest_tickets ANTI JOIN saved_tickets USING (id)) AS not_saved,
       (SELECT count(*) FROM latest_saved ANTI JOIN tickets USING (id)) AS not_listed
FROM latest_saved
