"""Datasets for the dashboard pages, each computed in a single pass over the tickets."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.codes import status_code, status_name
from ticketlens.functions.times import utc_date
from ticketlens.operators.kpis import ticket_kpis
from ticketlens.operators.preparation import parse_timestamps

HISTOGRAM_BINS = 20
LIST_COLUMNS = (
    "id",
    "subject",
    "status_name",
    "status",
    "priority",
    "created_at",
    "sentiment_label",
)


def overview(tickets: DataFrame) -> DataFrame:
    """Return headline KPIs and ticket counts as (``dataset``, ``label``, ``value``) rows.

    Tickets are counted by ``status`` name, by ``priority`` and by creation date (``daily``).
    """
    labelled = parse_timestamps(tickets, "created_at").withColumns(
        {"status_name": status_name("status"), "day": utc_date("created_at")}
    )
    unpivoted = labelled.selectExpr(
        "status",
        "satisfaction_rating",
        """stack(
            4, 'card', '', 'status', status_name, 'priority', string(priority), 'daily', string(day)
        ) AS (dataset, bar)""",
    )
    return ticket_kpis(
        unpivoted.filter("bar IS NOT NULL"), ["dataset", "bar"]
    ).selectExpr(
        "dataset",
        """explode(IF(
            dataset = 'card',
            map('total', ticket_count, 'resolved', resolved, 'csat', csat, 'nps', nps),
            map(bar, double(ticket_count))
        )) AS (label, value)""",
    )


def metrics_card(tickets: DataFrame) -> DataFrame:
    """Return a single row with CSAT, NPS and its breakdown, and SLA metrics."""
    return ticket_kpis(tickets).selectExpr(
        "csat",
        "nps",
        "promoter_pct",
        "detractor_pct",
        "passive_pct AS neutral_pct",
        "avg_hours",
        "compliance_pct",
        "within_sla",
        "resolved",
    )


def sentiment_charts(tickets: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count tickets by label, by day and label, and by confidence bin, with percent of total."""
    score_bin = f"least(floor({bins} * sentiment_score), {bins - 1})"
    unpivoted = (
        parse_timestamps(tickets, "created_at")
        .select(
            "sentiment_label",
            utc_date("created_at").alias("day"),
            F.expr(f"IF(sentiment_score BETWEEN 0 AND 1, {score_bin}, NULL) AS bin"),
        )
        .selectExpr("""stack(
            3,
            'distribution', 'all', sentiment_label,
            'daily', string(day), sentiment_label,
            'histogram', string(bin), 'all'
        ) AS (dataset, bucket, label)""")
    )
    counts = unpivoted.groupBy("dataset", "bucket", "label").agg(
        F.expr("count(*) AS ticket_count")
    )
    total = counts.selectExpr(
        "sum(IF(dataset = 'distribution', ticket_count, 0))"
    ).scalar()
    return counts.withColumn("pct", F.expr("100 * ticket_count") / total).dropna()


def status_shares(tickets: DataFrame) -> DataFrame:
    """Count tickets per status, with percent of total and frequency rank (``position``)."""
    counts = tickets.groupBy("status").agg(F.expr("count(*) AS ticket_count"))
    # Unpartitioned windows are safe here: there is only one row per status code.
    return counts.withColumn("status_name", status_name("status")).selectExpr(
        "status_name",
        "status",
        "ticket_count",
        "100 * ticket_count / sum(ticket_count) OVER () AS pct",
        "row_number() OVER (ORDER BY ticket_count DESC, status_name) AS position",
    )


def filter_options(tickets: DataFrame) -> DataFrame:
    """Return the ticket list's filter options: statuses ranked by name and priorities by code."""
    unpivoted = tickets.selectExpr(
        "stack(2, 'status', status, 'priority', priority) AS (filter_name, value)"
    )
    is_status = F.expr("filter_name = 'status'")
    label = F.when(is_status, status_name("value")).otherwise(F.expr("string(value)"))
    order_by = "IF(filter_name = 'priority', code, 0), label"
    return (
        unpivoted.filter("filter_name = 'status' OR value IS NOT NULL")
        .distinct()
        .withColumn("label", label)
        .withColumn(
            "code", F.when(is_status, status_code("label")).otherwise(F.col("value"))
        )
        .selectExpr(
            "filter_name",
            "label",
            "code",
            f"row_number() OVER (PARTITION BY filter_name ORDER BY {order_by}) AS position",
        )
    )


def ticket_list(
    tickets: DataFrame,
    statuses: Collection[str] | None = None,
    priorities: Collection[int] | None = None,
) -> DataFrame:
    """Filter tickets by status name and priority. Passing ``None`` disables that filter."""
    df = parse_timestamps(tickets, "created_at").withColumn(
        "status_name", status_name("status")
    )
    if statuses is not None:
        df = df.filter(F.col("status_name").isin(list(statuses)))
    if priorities is not None:
        df = df.filter(F.col("priority").isin(list(priorities)))
    return df.select([column for column in LIST_COLUMNS if column in df.columns])
