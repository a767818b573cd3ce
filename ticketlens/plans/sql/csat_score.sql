SELECT avg(satisfaction_rating) AS csat,
       count(satisfaction_rating) AS rated_tickets,
       count(*) AS total_tickets,
       100 * rated_tickets / nullif(total_tickets, 0) AS coverage_pct
FROM merge_ratings
