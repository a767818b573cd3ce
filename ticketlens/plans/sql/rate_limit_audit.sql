SELECT c.request_id, c.collector_id, c.request_type,
       count(h.request_id) AS prior_calls,
       greatest(c.minute_limit - prior_calls, 0) AS remaining,
       prior_calls >= 0.8 * c.minute_limit AS unsafe,
       if(prior_calls < c.minute_limit, 0, (60000000 - epoch_us(c.ts) + epoch_us(min(h.ts))) / 1e6)
           AS wait_seconds
FROM typed_calls c
LEFT JOIN (SELECT * FROM typed_calls WHERE ok) h
    ON h.collector_id = c.collector_id AND h.request_type = c.request_type
    AND (h.ts, h.request_id) < (c.ts, c.request_id)
    AND epoch_us(h.ts) >= epoch_us(c.ts) - 60000000
GROUP BY c.request_id, c.collector_id, c.request_type, c.minute_limit, c.ts
