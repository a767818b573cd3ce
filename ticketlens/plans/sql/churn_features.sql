SELECT requester_id,
       count(*) AS ticket_count,
       coalesce(avg(hours), 0) AS avg_response_time,
       count(*) FILTER (sentiment_label = 'negative') / count(*) AS negative_rate,
       count(*) FILTER (status = 5) AS reopened_count,
       avg(priority) AS avg_priority
FROM ticket_facts
WHERE requester_id IS NOT NULL
GROUP BY requester_id
