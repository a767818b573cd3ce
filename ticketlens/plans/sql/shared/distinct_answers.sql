SELECT DISTINCT ON (id) * FROM satisfaction_ratings
