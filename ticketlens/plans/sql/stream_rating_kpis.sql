SELECT agent_id,
       count(*) AS responses,
       count(*) FILTER (score >= 4) AS promoters,
       count(*) FILTER (score <= 2) AS detractors,
       avg(score) AS csat,
       100 * (promoters - detractors) / responses AS nps
FROM latest_rating
JOIN distinct_answers ON id = rating_id
WHERE score IS NOT NULL
GROUP BY agent_id
