SELECT requester_id, ticket_count, avg_response_time, coalesce(mean_score, 0) AS avg_sentiment,
       negative_rate, coalesce(avg_priority, 0) AS avg_priority
FROM churn_features
JOIN satisfaction_target USING (requester_id)
