SELECT requester_id,
       max(updated_at) AS last_updated_at,
       floor((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(last_updated_at)) / 86400e6)::INT
           AS days_since_last,
       if(days_since_last > 90, 1, 0) AS churn
FROM ticket_facts
WHERE requester_id IS NOT NULL
GROUP BY requester_id
