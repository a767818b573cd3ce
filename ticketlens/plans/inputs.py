"""Views of the raw tables used as inputs by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from ticketlens.functions.times import TimestampLike
from ticketlens.operators.customers import CHURN_DAYS, customer_profiles, with_churn
from ticketlens.operators.preparation import with_cleaned_text, with_sentiment
from ticketlens.operators.ratings import with_ratings
from ticketlens.runtime import checkpoint
from ticketlens.sources.raw import RawTables

# Default reference timestamp for time-dependent results. It is fixed rather than read from the
# system clock so that reruns are deterministic.
AS_OF = "2025-01-01T00:00:00Z"


def current_tickets(
    spark: SparkSession, data_dir: str, *, rated: bool = False, labelled: bool = False
) -> DataFrame:
    """Return each ticket's latest fetch, optionally with its rating and manual sentiment label."""
    raw = RawTables(spark, data_dir)
    tickets = raw.current("tickets")
    if rated:
        tickets = with_ratings(tickets, raw.rows("satisfaction_ratings"))
    if labelled:
        tickets = with_sentiment(tickets, raw.rows("sentiment_labels"))
    return tickets


def load_rated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each ticket's cleaned text and rating, checkpointed for both training and scoring."""
    tickets = with_cleaned_text(current_tickets(spark, data_dir, rated=True))
    return checkpoint(tickets.select("id", "cleaned_text", "satisfaction_rating"))


def build_customer_features(
    tickets: DataFrame, as_of: TimestampLike, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Build customer profiles with churn labels, checkpointed for iterative model training."""
    return checkpoint(with_churn(customer_profiles(tickets), as_of, churn_days))
