SELECT 100 * avg((rating >= 4)::INT - (rating <= 2)::INT) AS nps,
       100 * avg((rating >= 4)::INT) AS promoter_pct,
       100 * avg((rating = 3)::INT) AS passive_pct,
       100 * avg((rating <= 2)::INT) AS detractor_pct,
       count(*) FILTER (rating >= 4) AS promoters,
       count(*) FILTER (rating = 3) AS passives,
       count(*) FILTER (rating <= 2) AS detractors,
       count(rating) AS total_responses
FROM ticket_facts
