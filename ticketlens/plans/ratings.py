"""Jobs that process satisfaction survey ratings."""

from pyspark.sql import DataFrame, SparkSession

from ticketlens.functions.codes import rating_score
from ticketlens.operators import ratings
from ticketlens.plans.inputs import current_tickets
from ticketlens.sources.raw import RawTables


def ratings_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code, label and 1-5 score of each rating."""
    ratings_df = ratings.label_answers(
        RawTables(spark, data_dir).current("satisfaction_ratings")
    )
    score = rating_score("rating_value").alias("score")
    return ratings_df.select("id", "ticket_id", "rating_value", "rating_label", score)


def latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating and the rating count for each ticket."""
    ratings_df = RawTables(spark, data_dir).rows("satisfaction_ratings")
    latest_df = ratings.get_latest_answers(ratings_df).select(
        "ticket_id",
        "rating_id",
        "created_at",
        "rating_value",
        "rating_label",
        "score",
        "feedback",
    )
    return latest_df.join(ratings.count_answers(ratings_df), "ticket_id")


def merge_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket to its latest survey rating, falling back to its own rating text."""
    return current_tickets(spark, data_dir, rated=True).select(
        "id", "has_answer", "satisfaction_rating", "rating_label", "feedback"
    )


def rated_tickets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticket and customer counts in the ratings, by month and overall."""
    return ratings.estimate_distinct_counts(
        RawTables(spark, data_dir).rows("satisfaction_ratings")
    )
