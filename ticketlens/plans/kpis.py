"""Jobs that compute and record support KPIs."""

from pyspark.sql import DataFrame, SparkSession

from ticketlens.functions.codes import REOPENED
from ticketlens.functions.times import (
    TimestampLike,
    timestamp_literal,
    utc_midnight,
    utc_month,
)
from ticketlens.operators import complaints, kpis
from ticketlens.operators.preparation import parse_timestamps
from ticketlens.plans.inputs import AS_OF, current_tickets
from ticketlens.sources.raw import RawTables
from ticketlens.sources.workspace import Workspace


def csat_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean ticket rating (CSAT) and the percentage of tickets that are rated."""
    return kpis.ticket_kpis(current_tickets(spark, data_dir, rated=True)).selectExpr(
        "csat", "rated_tickets", "ticket_count AS total_tickets", "coverage_pct"
    )


def nps_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the net promoter score with a breakdown of promoters, passives and detractors."""
    return kpis.ticket_kpis(current_tickets(spark, data_dir, rated=True)).selectExpr(
        "nps",
        "promoter_pct",
        "passive_pct",
        "detractor_pct",
        "promoters",
        "passives",
        "detractors",
        "rated_tickets AS total_responses",
    )


def csat_from_text(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report CSAT from the rating text on tickets, with the score assigned to each text."""
    return kpis.csat_by_rating_text(current_tickets(spark, data_dir), strict=strict)


def nps_from_text(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report NPS from the rating text on tickets, with the category assigned to each text."""
    return kpis.nps_by_rating_text(current_tickets(spark, data_dir), strict=strict)


def customer_effort(
    spark: SparkSession, data_dir: str, *, reopened_status: int = REOPENED
) -> DataFrame:
    """Report the customer effort score, based on each customer's tickets and reopened tickets."""
    metrics = kpis.all_kpis(
        current_tickets(spark, data_dir), reopened_status=reopened_status
    )
    return metrics.select("ces", "customers", "customers_reopened")


def sla_compliance(
    spark: SparkSession, data_dir: str, *, sla_hours: float = kpis.SLA_HOURS
) -> DataFrame:
    """Report resolution times and SLA compliance for resolved tickets."""
    return kpis.service_level(current_tickets(spark, data_dir), sla_hours=sla_hours)


def sla_by_group(
    spark: SparkSession, data_dir: str, *, sla_hours: float = kpis.SLA_HOURS
) -> DataFrame:
    """Report SLA compliance for each support team."""
    return kpis.service_level(current_tickets(spark, data_dir), ["group_id"], sla_hours)


def sla_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response-time percentiles per priority, far more cheaply than an exact median."""
    return kpis.response_percentiles(current_tickets(spark, data_dir), ["priority"])


def kpis_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSAT, NPS and customer effort score for each support team."""
    metrics = kpis.all_kpis(current_tickets(spark, data_dir, rated=True), ["group_id"])
    return metrics.select(
        "group_id", "ticket_count", "rated_tickets", "csat", "nps", "ces"
    )


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's workload, SLA compliance, CSAT and negative-sentiment tickets."""
    tickets = current_tickets(spark, data_dir, rated=True, labelled=True)
    return kpis.agent_scorecards(tickets, RawTables(spark, data_dir).current("agents"))


def kpi_snapshot_append(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    date: TimestampLike = AS_OF
) -> DataFrame:
    """Append the headline KPIs of all tickets to the metrics table as a snapshot for ``date``."""
    tickets = current_tickets(spark, data_dir, rated=True)
    metrics = kpis.headline_metrics(tickets, timestamp_literal(date))
    return Workspace(spark, work_dir).warehouse.append_metrics(metrics)


def kpi_monthly_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the metrics table by appending the headline KPIs for each ticket creation month."""
    tickets = parse_timestamps(
        current_tickets(spark, data_dir, rated=True), "created_at"
    )
    metrics = kpis.headline_metrics(tickets, utc_midnight(utc_month("created_at")))
    return Workspace(spark, work_dir).warehouse.append_metrics(metrics)


def complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per tag."""
    return complaints.count_complaints(current_tickets(spark, data_dir))


def complaint_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's complaints per hundred units sold."""
    raw = RawTables(spark, data_dir)
    return complaints.complaint_rates(
        raw.current("tickets"), raw.current("product_sales")
    )


def top_complaints_monthly(
    spark: SparkSession, data_dir: str, *, top_n: int = 10
) -> DataFrame:
    """Rank the top ``top_n`` tags by complaint count in each month."""
    return complaints.top_complaints_by_month(current_tickets(spark, data_dir), top_n)


def product_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticket and customer counts, CSAT and negative-sentiment share for each product."""
    tickets = current_tickets(spark, data_dir, rated=True, labelled=True)
    sales = RawTables(spark, data_dir).current("product_sales")
    return complaints.satisfaction_by_product(tickets, sales)
