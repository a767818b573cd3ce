"""Per-customer features and targets for the churn and satisfaction models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.codes import REOPENED
from ticketlens.functions.times import (
    TimestampLike,
    timestamp_literal,
    response_hours,
    whole_days_between,
)
from ticketlens.operators.preparation import parse_timestamps
from ticketlens.schemas import WAREHOUSE_TICKET_SCHEMA, add_missing_columns

CHURN_FEATURES = (
    "ticket_count",
    "avg_response_time",
    "negative_rate",
    "reopened_count",
    "avg_priority",
)
SATISFACTION_FEATURES = (
    "ticket_count",
    "avg_response_time",
    "avg_sentiment",
    "negative_rate",
    "avg_priority",
)
# Maps a feature to the feature that is its upper bound.
FEATURE_CEILINGS = {"reopened_count": "ticket_count"}
# Possible sources of ticket sentiment and the features derived from it.
GIVEN_SENTIMENT = "given_sentiment"
PREDICTED_SENTIMENT = "predicted_sentiment"
CHURN_DAYS = 90
# Avoids division by zero in min-max scaling when all customers have the same mean score.
_SCALE_EPSILON = 1e-6


def customer_profiles(tickets: DataFrame, reopened_status: int = REOPENED) -> DataFrame:
    """Return one row per requester with the features and target inputs of both models.

    This is a single groupBy with partial aggregation, so a requester with most of the tickets
    does not cause skew. ``avg_priority``, ``mean_score`` and ``last_updated_at`` are null when
    a customer has no such values; the other averages default to 0.
    """
    tickets = add_missing_columns(parse_timestamps(tickets), WAREHOUSE_TICKET_SCHEMA)
    return (
        tickets.filter("requester_id IS NOT NULL")
        .withColumn("hours", response_hours())
        .groupBy("requester_id")
        .agg(
            F.expr("count(*) AS ticket_count"),
            F.expr("coalesce(avg(hours), 0) AS avg_response_time"),
            F.expr(
                "count_if(sentiment_label = 'negative') / count(*) AS negative_rate"
            ),
            F.expr(f"count_if(status = {reopened_status}) AS reopened_count"),
            F.expr("avg(priority) AS avg_priority"),
            F.expr(
                "avg(IF(sentiment_score BETWEEN 0 AND 1, sentiment_score, NULL)) AS mean_score"
            ),
            F.expr("max(updated_at) AS last_updated_at"),
        )
        .selectExpr("*", "coalesce(mean_score, 0) AS avg_sentiment")
    )


def with_churn(
    profiles: DataFrame, as_of: TimestampLike, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Add ``days_since_last`` and ``churn`` (1 if inactive for over ``churn_days`` whole days)."""
    inactive_days = whole_days_between(
        F.col("last_updated_at"), timestamp_literal(as_of)
    )
    return profiles.withColumn("days_since_last", inactive_days).withColumn(
        "churn", F.expr(f"IF(days_since_last > {churn_days}, 1, 0)")
    )


def with_satisfaction(profiles: DataFrame) -> DataFrame:
    """Add ``satisfaction``: ``mean_score`` min-max scaled to 0-10 across all customers."""
    bounds = profiles.selectExpr(
        "struct(min(mean_score) AS low, max(mean_score) AS high)"
    ).scalar()
    scaled_expr = (
        f"10 * (mean_score - _span.low) / (_span.high - _span.low + {_SCALE_EPSILON:e})"
    )
    with_bounds = profiles.withColumn("_span", bounds)
    return with_bounds.withColumn("satisfaction", F.expr(scaled_expr)).drop("_span")
