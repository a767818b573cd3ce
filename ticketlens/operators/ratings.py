"""Decode satisfaction survey answers and join the latest one to each ticket."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.codes import get_main_rating, rating_label, rating_score
from ticketlens.functions.ratings import text_score
from ticketlens.functions.times import parse_instant, utc_month
from ticketlens.operators.versions import get_latest_records

# The latest answer is chosen by creation time; ties go to the higher answer id.
ANSWER_ORDER = ("created_at", "rating_id")
# 2^14 HyperLogLog registers keep a distinct count's standard error below one percent.
_SKETCH_BITS = 14


def label_answers(answers: DataFrame) -> DataFrame:
    """Add the main question's code as ``rating_value`` and its name as ``rating_label``."""
    rated_df = answers.withColumn("rating_value", get_main_rating("ratings"))
    return rated_df.withColumn("rating_label", rating_label("rating_value"))


def get_latest_answers(answers: DataFrame) -> DataFrame:
    """Return each ticket's latest answer with its label and score, even if it has no valid code.

    ``answers`` may contain duplicates. The answer's ``id`` is renamed to ``rating_id``.
    """
    parsed_df = (
        answers.filter("ticket_id IS NOT NULL")
        .withColumnRenamed("id", "rating_id")
        .withColumns(
            {
                "created_at": parse_instant("created_at"),
                "rating_value": get_main_rating("ratings"),
            }
        )
    )
    return get_latest_records(parsed_df, ["ticket_id"], ANSWER_ORDER).withColumns(
        {
            "rating_label": rating_label("rating_value"),
            "score": rating_score("rating_value"),
        }
    )


def count_answers(answers: DataFrame) -> DataFrame:
    """Count distinct ``answers`` per ``ticket_id``."""
    return answers.groupBy("ticket_id").agg(F.expr("count(DISTINCT id) AS answers"))


def ticket_rating_score(tickets: DataFrame) -> Column:
    """The 1 to 5 score in the tickets' ``satisfaction_rating``, be that text, number or absent."""
    dtype = dict(tickets.dtypes).get("satisfaction_rating")
    if dtype is None:
        return F.expr("double(NULL)")
    if dtype == "string":
        return text_score("satisfaction_rating").cast("double")
    return F.expr(
        "IF(satisfaction_rating BETWEEN 1 AND 5, double(satisfaction_rating), NULL)"
    )


def with_ratings(tickets: DataFrame, answers: DataFrame | None) -> DataFrame:
    """Make ``satisfaction_rating`` a number and add ``rating_label``, ``feedback``, ``has_answer``.

    The rating is the score of the ticket's newest answer. Where that gives none, the ticket's
    own rating stands in; older answers never do.
    """
    if answers is None:
        return tickets.withColumns(
            {
                "satisfaction_rating": ticket_rating_score(tickets),
                "rating_label": F.expr("string(NULL)"),
                "feedback": F.expr("string(NULL)"),
                "has_answer": F.lit(False),
            }
        )
    latest_answers_df = get_latest_answers(answers).selectExpr(
        "ticket_id AS id",
        "score AS _score",
        "rating_label",
        "feedback",
        "true AS has_answer",
    )
    # Deduplication leaves both sides partitioned and sorted by id, so a sort-merge join needs no
    # extra shuffle or sort.
    base_df = tickets.drop("rating_label", "feedback", "has_answer")
    joined_df = base_df.join(latest_answers_df.hint("merge"), "id", "left")
    return joined_df.withColumns(
        {
            "satisfaction_rating": F.coalesce(
                F.expr("double(_score)"), ticket_rating_score(tickets)
            ),
            "has_answer": F.expr("has_answer IS NOT NULL"),
        }
    ).drop("_score")


def label_distribution(labelled_df: DataFrame) -> DataFrame:
    """Return the answer count and percentage per ``rating_label``, with the rated ticket count."""
    totals = labelled_df.selectExpr(
        "struct(count(*) AS answers, count(DISTINCT ticket_id) AS tickets)"
    ).scalar()
    return (
        labelled_df.filter("rating_label IS NOT NULL")
        .groupBy("rating_label")
        .agg(F.expr("count(*) AS answers"))
        .withColumn("overall", totals)
        .selectExpr(
            "rating_label",
            "answers",
            "100 * answers / overall.answers AS pct",
            "overall.answers AS total_answers",
            "overall.tickets AS rated_tickets",
        )
    )


def estimate_distinct_counts(answers: DataFrame) -> DataFrame:
    """Estimate distinct tickets and users per month, for undated answers, and overall (``all``).

    A single pass builds a HyperLogLog sketch per month, and their union gives the overall count,
    so no ids are shuffled and duplicates do not affect the result.
    """
    month = F.substring(utc_month("created_at").cast("string"), 1, 7)
    monthly_df = (
        answers.withColumn("created_at", parse_instant("created_at"))
        .groupBy(F.coalesce(month, F.lit("unknown")).alias("month"))
        .agg(
            F.hll_sketch_agg("ticket_id", _SKETCH_BITS).alias("tickets"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        )
    )
    merged_df = (
        monthly_df.selectExpr(
            "explode(array(month, 'all')) AS period", "tickets", "users"
        )
        .groupBy("period")
        .agg(
            F.expr("hll_union_agg(tickets) AS tickets"),
            F.expr("hll_union_agg(users) AS users"),
        )
    )
    # A sketch that was never merged estimates from its update history, which depends on row
    # order. Merging it with itself makes the estimate depend only on the registers.
    return merged_df.selectExpr(
        "period",
        "hll_sketch_estimate(hll_union(tickets, tickets)) AS rated_tickets",
        "hll_sketch_estimate(hll_union(users, users)) AS rating_users",
    )
