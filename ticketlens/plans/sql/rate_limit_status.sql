WITH collectors AS (
    SELECT collector_id, max(ts) AS last_ts,
           list(try_cast(ratelimit_remaining AS BIGINT) ORDER BY ts DESC, request_id DESC)
               FILTER (ok AND regexp_full_match(ratelimit_remaining, ' *[+-]?\d+ *')) AS left_over,
           list(try_cast(ratelimit_total AS BIGINT) ORDER BY ts DESC, request_id DESC)
               FILTER (ok AND regexp_full_match(ratelimit_total, ' *[+-]?\d+ *')) AS totals
    FROM typed_calls
    GROUP BY collector_id
),
slots AS (
    SELECT *,
           unnest(['ticket_create', 'ticket_update', 'tickets_list', 'contacts_list', 'ticket_get',
                   'contact_get', 'agents_list', 'satisfaction_ratings', 'other']) AS request_type,
           unnest([160, 160, 100, 100, 50, 100, 100, 100, 100]) AS minute_limit
    FROM collectors
)
SELECT s.collector_id, s.request_type, s.minute_limit, s.last_ts,
       count(*) FILTER (ok AND epoch_us(ts) >= epoch_us(last_ts) - 60000000) AS recent_calls,
       greatest(s.minute_limit - recent_calls, 0) AS remaining,
       any_value(list_any_value(left_over)) AS api_remaining,
       any_value(list_any_value(totals)) AS api_total
FROM slots s
LEFT JOIN typed_calls USING (collector_id, request_type)
GROUP BY s.collector_id, s.request_type, s.minute_limit, s.last_ts
