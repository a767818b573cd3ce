"""Complaint metrics per product, derived from ticket tags.

Tags are matched exactly. They are aggregated before the join with the product list, so a very
frequent tag contributes a single row and does not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.tags import join_tags, split_tags
from ticketlens.functions.times import utc_month
from ticketlens.operators.preparation import parse_timestamps
from ticketlens.operators.ratings import ticket_rating_score


def count_complaints(tickets: DataFrame, *by: str) -> DataFrame:
    """Count ``complaints`` per ``tag``. Duplicate tags on a ticket are each counted."""
    exploded = tickets.select(*by, F.explode(_parse_tags(tickets)).alias("tag"))
    return exploded.groupBy(*by, "tag").agg(F.expr("count(*) AS complaints"))


def complaint_rates(tickets: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute complaints per 100 units for each product in ``sales``; 0 if none were sold."""
    counts = count_complaints(tickets).withColumnRenamed("tag", "product")
    return sales.join(counts, "product", "left").selectExpr(
        "product",
        "units_sold",
        "coalesce(complaints, 0) AS complaints",
        "IF(units_sold > 0, 100 * coalesce(complaints, 0) / units_sold, 0) AS rate_pct",
    )


def top_complaints_by_month(tickets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` tags per creation month, breaking ties in code-point order."""
    monthly = parse_timestamps(tickets, "created_at").withColumn(
        "month", utc_month("created_at")
    )
    rank_expr = "row_number() OVER (PARTITION BY month ORDER BY complaints DESC, tag)"
    return (
        count_complaints(monthly.filter("month IS NOT NULL"), "month")
        .selectExpr("month", f"{rank_expr} AS position", "tag", "complaints")
        .filter(f"position <= {top_n}")
    )


def satisfaction_by_product(tickets: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute ticket count, customer count, CSAT and negative sentiment rate per product.

    A ticket counts once for each distinct product it is tagged with.
    """
    mentions = tickets.select(
        "requester_id",
        ticket_rating_score(tickets).alias("score"),
        F.expr("sentiment_label <=> 'negative' AS is_negative"),
        F.explode(F.array_distinct(_parse_tags(tickets))).alias("product"),
    )
    metrics = mentions.groupBy("product").agg(
        F.expr("count(*) AS ticket_count"),
        F.expr("count(DISTINCT requester_id) AS customers"),
        F.expr("avg(score) AS csat"),
        F.expr("avg(int(is_negative)) AS negative_rate"),
    )
    products = sales.select("product").join(metrics, "product", "left")
    return products.fillna(0, ["ticket_count", "customers"])


def _parse_tags(tickets: DataFrame) -> Column:
    is_string = dict(tickets.dtypes)["tags"] == "string"
    return split_tags("tags" if is_string else join_tags("tags"))
