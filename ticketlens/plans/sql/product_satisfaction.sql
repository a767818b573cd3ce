WITH mentions AS (SELECT DISTINCT id, tag, requester_id, rating, sentiment_label FROM ticket_tags)
SELECT product,
       count(id) AS ticket_count,
       count(DISTINCT requester_id) AS customers,
       avg(rating) AS csat,
       count(*) FILTER (sentiment_label = 'negative') / nullif(ticket_count, 0) AS negative_rate
FROM product_sales
LEFT JOIN mentions ON tag = product
GROUP BY product
