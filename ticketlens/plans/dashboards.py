"""Read-only jobs that produce the data for the dashboard pages.

They read the raw tickets by default. If ``work_dir`` is set, they read the tickets that an
analysis run stored there, including predicted sentiment.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ticketlens.errors import MissingDataset
from ticketlens.operators import dashboards
from ticketlens.plans.inputs import current_tickets
from ticketlens.sources.workspace import Workspace


def dashboard_overview(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the headline metrics and the ticket counts by status, priority and day."""
    return dashboards.overview(_load_tickets(spark, data_dir, work_dir, rated=True))


def dashboard_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return CSAT and the metrics for the NPS chart and SLA card in one row."""
    return dashboards.metrics_card(_load_tickets(spark, data_dir, work_dir, rated=True))


def dashboard_sentiments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the sentiment label distribution, daily label counts and a confidence histogram."""
    return dashboards.sentiment_charts(
        _load_tickets(spark, data_dir, work_dir, labelled=True)
    )


def dashboard_ticket_list(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    statuses: Collection[str] | None = ("Open", "Pending", "Waiting on Customer"),
    priorities: Collection[int] | None = (3, 4),
) -> DataFrame:
    """List tickets filtered by status name and priority.

    Defaults to unresolved, high-priority tickets. Pass None to disable a filter.
    """
    tickets = _load_tickets(spark, data_dir, work_dir, labelled=True)
    return dashboards.ticket_list(tickets, statuses, priorities)


def ticket_filter_options(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the options for the ticket list's status and priority filters."""
    return dashboards.filter_options(_load_tickets(spark, data_dir, work_dir))


def status_distribution(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count tickets per status, with each status's percentage and rank."""
    return dashboards.status_shares(_load_tickets(spark, data_dir, work_dir))


def _load_tickets(
    spark: SparkSession, data_dir: str, work_dir: str | None, **joined: bool
) -> DataFrame:
    if not work_dir:
        return current_tickets(spark, data_dir, **joined)
    stored = Workspace(spark, work_dir).warehouse.tickets.read()
    if not stored.inputFiles():
        raise MissingDataset(
            f"No tickets were loaded into {work_dir}; run etl_load there first."
        )
    return stored
