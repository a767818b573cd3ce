WITH parsed AS (
    SELECT id,
           instant(created_at) AS created_at, instant(updated_at) AS updated_at,
           instant(due_by) AS due_by, instant(fr_due_by) AS fr_due_by
    FROM latest_tickets
)
SELECT *,
       (epoch_us(updated_at) - epoch_us(created_at)) / 3600e6 AS response_hours,
       created_at::DATE AS created_date
FROM parsed
