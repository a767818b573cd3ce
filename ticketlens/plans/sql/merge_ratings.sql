SELECT t.id,
       a.ticket_id IS NOT NULL AS has_answer,
       coalesce(a.score, own.score)::DOUBLE AS satisfaction_rating,
       a.rating_label, a.feedback
FROM latest_tickets t
LEFT JOIN latest_rating a ON a.ticket_id = t.id
LEFT JOIN csat_from_text own ON own.rating_text = t.satisfaction_rating
