"""Support KPIs: customer satisfaction, net promoter score, customer effort and SLA compliance.

Each takes one row per ticket, in the raw or warehouse schema, and optional columns to group ``by``.
Without grouping columns the result is always exactly one row, with nulls for undefined metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.codes import REOPENED, RESOLVED
from ticketlens.functions.ratings import text_promoter_class, text_score
from ticketlens.functions.times import response_hours
from ticketlens.operators.preparation import parse_timestamps
from ticketlens.operators.ratings import ticket_rating_score
from ticketlens.operators.skew import running_totals
from ticketlens.schemas import WAREHOUSE_TICKET_SCHEMA, add_missing_columns

SLA_HOURS = 24
# Minimum promoter score and maximum detractor score on the 1 to 5 rating scale.
PROMOTER_SCORE = 4
DETRACTOR_SCORE = 2

# Maps each name in the metrics table to its source KPI column.
HEADLINE_METRICS = {
    "csat": "csat",
    "nps": "nps",
    "nps_promoter_pct": "promoter_pct",
    "nps_detractor_pct": "detractor_pct",
    "ces": "ces",
    "sla_compliance": "compliance_pct",
    "avg_response_time": "avg_hours",
}

# These counts and sums are additive, so they can be pre-aggregated per customer.
_BASE_AGGREGATES = {
    "ticket_count": "count(*)",
    "rated_tickets": "count(score)",
    "score_sum": "sum(score)",
    "promoters": f"count_if(score >= {PROMOTER_SCORE})",
    "passives": f"count_if(score > {DETRACTOR_SCORE} AND score < {PROMOTER_SCORE})",
    "detractors": f"count_if(score <= {DETRACTOR_SCORE})",
    "resolved": "count_if(is_resolved)",
    "within_sla": "count_if(in_time)",
    "timed": "count(hours)",
    "hours_sum": "sum(hours)",
    "negative_tickets": "count_if(sentiment_label = 'negative')",
}
_RATIO_EXPRS = (
    "try_divide(score_sum, rated_tickets) AS csat",
    "try_divide(100 * rated_tickets, ticket_count) AS coverage_pct",
    "try_divide(100 * (promoters - detractors), rated_tickets) AS nps",
    "try_divide(100 * promoters, rated_tickets) AS promoter_pct",
    "try_divide(100 * passives, rated_tickets) AS passive_pct",
    "try_divide(100 * detractors, rated_tickets) AS detractor_pct",
    "try_divide(100 * within_sla, resolved) AS compliance_pct",
    "try_divide(hours_sum, timed) AS avg_hours",
)


def ticket_kpis(
    tickets: DataFrame, by: Sequence[str] = (), sla_hours: float = SLA_HOURS
) -> DataFrame:
    """Compute ticket counts, CSAT, NPS and SLA metrics in a single aggregation.

    ``csat`` is the mean rating and ``nps`` the percentage rated 4 or 5 minus that rated 1 or 2.
    ``compliance_pct`` is the percentage of resolved tickets last updated within ``sla_hours`` of
    creation, and ``avg_hours`` the mean resolution time. Select the metrics you need; unused
    metrics and their input columns are pruned from the query plan.
    """
    return _aggregate_tickets(tickets, by, sla_hours).selectExpr("*", *_RATIO_EXPRS)


def all_kpis(
    tickets: DataFrame,
    by: Sequence[str] = (),
    sla_hours: float = SLA_HOURS,
    reopened_status: int = REOPENED,
) -> DataFrame:
    """Compute ``ticket_kpis`` and the customer effort score ``ces`` in one pass over the tickets.

    Effort is (r + n) / n for a customer with n tickets, r of them reopened. ``ces`` is the mean
    effort of customers with a reopened ticket, or the mean n divided by 10 if there are none.
    """
    reopened = F.expr(f"count_if(status = {reopened_status}) AS reopened")
    customer_keys = by if "requester_id" in by else [*by, "requester_id"]
    per_customer = _aggregate_tickets(tickets, customer_keys, sla_hours, reopened)
    has_id = "requester_id IS NOT NULL"
    totals = per_customer.groupBy(*by).agg(
        *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _BASE_AGGREGATES],
        F.expr("count(requester_id) AS customers"),
        F.expr(f"count_if({has_id} AND reopened > 0) AS customers_reopened"),
        F.expr(f"""coalesce(
            avg((reopened + ticket_count) / ticket_count) FILTER (WHERE {has_id} AND reopened > 0),
            avg(ticket_count) FILTER (WHERE {has_id}) / 10
        ) AS ces"""),
    )
    return totals.selectExpr("*", *_RATIO_EXPRS)


def headline_metrics(tickets: DataFrame, date: Column) -> DataFrame:
    """Build metrics table rows, one per ``date`` and headline KPI, skipping null dates and values."""
    dated = tickets.withColumn("date", date).filter("date IS NOT NULL")
    map_args = ", ".join(
        f"'{name}', {column}" for name, column in HEADLINE_METRICS.items()
    )
    return (
        all_kpis(dated, ["date"])
        .selectExpr("date", f"explode(map({map_args})) AS (metric_name, metric_value)")
        .filter("metric_value IS NOT NULL")
        .selectExpr("*", "'kpi' AS category")
    )


def service_level(
    tickets: DataFrame, by: Sequence[str] = (), sla_hours: float = SLA_HOURS
) -> DataFrame:
    """Compute SLA compliance and the mean and exact median hours for resolved tickets.

    Spark's ``median`` collects a group's values in a single task. To avoid that, tickets are
    counted per distinct duration and the median is found from a distributed running count.
    """
    durations = (
        _with_kpi_inputs(tickets, sla_hours)
        .filter("is_resolved")
        .groupBy(*by, "hours")
        .agg(
            *[
                F.expr(f"{_BASE_AGGREGATES[c]} AS {c}")
                for c in ("resolved", "within_sla", "timed")
            ]
        )
    )
    cumulative = running_totals(durations, by, ["hours"], sums=["timed"])
    is_median = "2 * running_timed >= overall_timed AND 2 * (running_timed - timed) <= overall_timed"
    return cumulative.groupBy(*by).agg(
        F.expr("coalesce(sum(resolved), 0) AS resolved"),
        F.expr("coalesce(sum(within_sla), 0) AS within_sla"),
        F.expr("100 * sum(within_sla) / sum(resolved) AS compliance_pct"),
        F.expr("try_divide(sum(hours * timed), sum(timed)) AS avg_hours"),
        F.expr(f"avg(hours) FILTER (WHERE {is_median}) AS median_hours"),
    )


def response_percentiles(
    tickets: DataFrame, by: Sequence[str] = (), relative_error: float = 0.001
) -> DataFrame:
    """Approximate the p50, p90 and p99 hours of resolved tickets using quantile sketches."""
    accuracy = round(1 / relative_error)
    return (
        _with_kpi_inputs(tickets, SLA_HOURS)
        .groupBy(*by)
        .agg(
            F.expr("count(hours) AS ticket_count"),
            F.expr(f"percentile_approx(hours, array(0.5, 0.9, 0.99), {accuracy}) AS p"),
        )
        .filter("ticket_count > 0")
        .selectExpr(
            *by,
            "ticket_count",
            "p[0] AS p50_hours",
            "p[1] AS p90_hours",
            "p[2] AS p99_hours",
        )
    )


def agent_scorecards(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute workload, SLA compliance, CSAT and negative ticket count per agent or responder."""
    assigned = tickets.filter("responder_id IS NOT NULL").selectExpr(
        "*", "responder_id AS agent_id"
    )
    agent_names = agents.selectExpr("id AS agent_id", "name")
    counts = ("ticket_count", "resolved", "negative_tickets")
    return agent_names.join(
        ticket_kpis(assigned, ["agent_id"]), "agent_id", "full"
    ).selectExpr(
        "agent_id",
        "name",
        *[f"coalesce({c}, 0) AS {c}" for c in counts],
        "compliance_pct",
        "csat",
    )


def csat_by_rating_text(tickets: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the ticket count and ``score`` per rating text, with the overall ``csat``."""
    counts = _count_by_rating_text(tickets).withColumn(
        "score", text_score("rating_text", strict=strict)
    )
    return counts.withColumn("csat", _ticket_weighted_mean(counts, "score"))


def nps_by_rating_text(tickets: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the ticket count and ``category`` per rating text, with the overall ``nps``."""
    category = text_promoter_class("rating_text", strict=strict)
    counts = _count_by_rating_text(tickets).withColumn("category", category)
    points_expr = "map('promoter', 100, 'passive', 0, 'detractor', -100)[category]"
    return counts.withColumn("nps", _ticket_weighted_mean(counts, points_expr))


def _with_kpi_inputs(tickets: DataFrame, sla_hours: float) -> DataFrame:
    tickets = add_missing_columns(parse_timestamps(tickets), WAREHOUSE_TICKET_SCHEMA)
    is_resolved = F.expr(f"status = {RESOLVED}")
    return tickets.withColumns(
        {
            "score": ticket_rating_score(tickets),
            "is_resolved": is_resolved,
            "hours": F.when(is_resolved, response_hours()),
        }
    ).withColumn("in_time", F.col("hours") <= sla_hours)


def _aggregate_tickets(
    tickets: DataFrame, by: Sequence[str], sla_hours: float, *extra_aggs: Column
) -> DataFrame:
    base_aggs = [F.expr(f"{expr} AS {name}") for name, expr in _BASE_AGGREGATES.items()]
    return (
        _with_kpi_inputs(tickets, sla_hours).groupBy(*by).agg(*base_aggs, *extra_aggs)
    )


def _count_by_rating_text(tickets: DataFrame) -> DataFrame:
    return (
        tickets.selectExpr("satisfaction_rating AS rating_text")
        .filter("rating_text IS NOT NULL")
        .groupBy("rating_text")
        .agg(F.expr("count(*) AS ticket_count"))
    )


def _ticket_weighted_mean(counts: DataFrame, expr: str) -> Column:
    return counts.selectExpr(
        f"sum({expr} * ticket_count) / sum(ticket_count) FILTER (WHERE {expr} IS NOT NULL)"
    ).scalar()
