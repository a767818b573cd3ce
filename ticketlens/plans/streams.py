"""Streaming jobs that process all available data in a raw table and return their output table.

Rerunning a job with the same ``work_dir`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketlens.models import sentiment
from ticketlens.operators.preparation import parse_timestamps
from ticketlens.plans.enrichment import ENRICHMENT_SUMMARY_EXPRS
from ticketlens.plans.inputs import current_tickets
from ticketlens.plans.landing import VERSION_SUMMARY_COLUMNS
from ticketlens.plans.stages import get_upsert_target
from ticketlens.schemas import TICKET_DETAILS_SCHEMA
from ticketlens.sources.raw import RawTables
from ticketlens.sources.workspace import Workspace
from ticketlens.streaming import ratings, requests, tickets
from ticketlens.streaming.sinks import run_available_now


def stream_ticket_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert streamed updates into the current-tickets table, initialised from the full pull."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    target = get_upsert_target(raw, workspace)
    writer = tickets.upsert_tickets(raw.stream("ticket_updates"), target)
    run_available_now(spark, writer, workspace.stream_checkpoint("current_tickets"))
    return parse_timestamps(
        target.read().select("id", *VERSION_SUMMARY_COLUMNS, "fetched_at")
    )


def stream_enrich_tickets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich each incoming ticket version and append it to ``enriched_versions``."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    target = workspace.dataset("enriched_versions", tickets.ENRICHED_VERSION_SCHEMA)
    details_df = _sorted_details(raw, workspace)
    writer = tickets.enrich_versions(raw.stream("ticket_updates"), details_df, target)
    run_available_now(spark, writer, workspace.stream_checkpoint("enriched_versions"))
    return target.read().selectExpr(
        "id", "fetched_at", "has_details", *ENRICHMENT_SUMMARY_EXPRS
    )


def stream_daily_tickets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the count of tickets created per day."""
    workspace = Workspace(spark, work_dir)
    target = workspace.keyed_dataset(
        "daily_tickets", tickets.DAILY_COUNT_SCHEMA, ["created_date"]
    )
    writer = tickets.count_daily_tickets(
        RawTables(spark, data_dir).stream("tickets"), target
    )
    run_available_now(spark, writer, workspace.stream_checkpoint("daily_tickets"))
    return target.read()


def stream_request_rate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Monitor requests for one-minute windows where a collector nears or exceeds a rate limit."""
    workspace = Workspace(spark, work_dir)
    key_columns = requests.WINDOW_KEY_SCHEMA.names
    target = workspace.keyed_dataset(
        "request_rate", requests.WINDOW_COUNT_SCHEMA, key_columns
    )
    writer = requests.monitor_request_rate(
        RawTables(spark, data_dir).stream("request_log"), target
    )
    run_available_now(spark, writer, workspace.stream_checkpoint("request_rate"))
    return target.read()


def stream_rating_kpis(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update CSAT and NPS per agent, using only each ticket's latest rating."""
    workspace = Workspace(spark, work_dir)
    latest_ratings = workspace.keyed_dataset(
        "newest_answers", ratings.LATEST_RATING_SCHEMA, ["ticket_id"]
    )
    agent_metrics = workspace.dataset("agent_ratings", ratings.AGENT_METRICS_SCHEMA)
    ratings_stream = RawTables(spark, data_dir).stream("satisfaction_ratings")
    writer = ratings.track_agent_ratings(ratings_stream, latest_ratings, agent_metrics)
    run_available_now(spark, writer, workspace.stream_checkpoint("agent_ratings"))
    return agent_metrics.read().drop("score_sum")


def stream_sentiment_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    language: str = "pt",
    model_name: str | None = None,
) -> DataFrame:
    """Score each incoming ticket version with a sentiment model fitted before the stream starts."""
    workspace = Workspace(spark, work_dir)
    rated_df = current_tickets(spark, data_dir, rated=True)
    model = sentiment.load_or_train(workspace.models, rated_df, language, model_name)
    target = workspace.dataset("scored_versions", tickets.SCORED_VERSION_SCHEMA)
    updates_stream = RawTables(spark, data_dir).stream("ticket_updates")
    writer = tickets.score_versions(updates_stream, model, target)
    run_available_now(spark, writer, workspace.stream_checkpoint("scored_versions"))
    return target.read()


def _sorted_details(raw: RawTables, workspace: Workspace) -> DataFrame:
    """Return the latest ticket details, sorted by id so micro-batches can skip unneeded files.

    The sorted copy is rebuilt only when the source table has changed.
    """
    details = workspace.keyed_dataset("sorted_details", TICKET_DETAILS_SCHEMA, ["id"])
    source_version = raw.edition("ticket_details")
    if not any(source_version in commit.path for commit in details.commits.live()):
        details.replace_sorted(raw.current("ticket_details"), source_version)
    return details.read()
