WITH placed AS (
    SELECT *, unnest([time_bucket(INTERVAL 10 SECOND, make_timestamp(epoch_us(ts)))
                      - to_seconds(back) FOR back IN range(0, 60, 10)]) AS window_start
    FROM typed_calls
)
SELECT collector_id, request_type, window_start,
       count(*) AS calls,
       count(*) FILTER (ok) AS successful,
       successful >= 0.8 * minute_limit AS unsafe,
       successful > minute_limit AS over_limit
FROM placed
GROUP BY collector_id, request_type, window_start, minute_limit
