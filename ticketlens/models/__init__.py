"""Training, scoring and explaining the sentiment, churn and satisfaction models."""
