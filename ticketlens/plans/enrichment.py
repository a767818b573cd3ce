"""Jobs that enrich tickets with their details and track enrichment progress."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators import enrichment, threads
from ticketlens.runtime import is_readable
from ticketlens.schemas import TICKET_SCHEMA
from ticketlens.sources.progress import NUM_CHECKPOINTS, enrich_with_checkpoints
from ticketlens.sources.raw import RawTables
from ticketlens.sources.workspace import Workspace

REQUESTER_COLUMNS = (
    "requester_email",
    "requester_name",
    "requester_mobile",
    "requester_phone",
)
ENRICHMENT_SUMMARY_EXPRS = (
    "status",
    "description",
    "description_text",
    "array_size(conversations) AS conversation_count",
    *REQUESTER_COLUMNS,
)


def enrich_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    includes: Collection[str] = enrichment.INCLUDES
) -> DataFrame:
    """Enrich every ticket with its conversations, requester contact data and full text."""
    raw = RawTables(spark, data_dir)
    enriched = enrichment.enrich(
        raw.current("tickets"), raw.current("ticket_details"), includes
    )
    return enriched.selectExpr(
        "id",
        "action = 'applied' AS has_details",
        "subject",
        "requester_id",
        "description",
        "description_text",
        "conversations",
        *REQUESTER_COLUMNS,
    )


def ticket_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticket's messages into one array in chronological order."""
    return threads.build_threads(
        RawTables(spark, data_dir).current("ticket_conversations")
    )


def ticket_thread_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = threads.PAGE_SIZE
) -> DataFrame:
    """Paginate each ticket's messages in order, for threads too long to fit in one row."""
    messages = RawTables(spark, data_dir).current("ticket_conversations")
    return threads.paginate_threads(messages, page_size)


def pending_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickets that a restarted enrichment run still has to fetch, and why."""
    raw = RawTables(spark, data_dir)
    return enrichment.pending_tickets(raw.rows("tickets"), raw.current("saved_tickets"))


def enrichment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report progress counts for an interrupted enrichment run."""
    raw = RawTables(spark, data_dir)
    return enrichment.progress_counts(raw.rows("tickets"), raw.current("saved_tickets"))


def progress_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    keep_saved: bool = False
) -> DataFrame:
    """Merge newly enriched tickets into the saved progress, preserving completed enrichment."""
    raw = RawTables(spark, data_dir)
    progress = Workspace(spark, work_dir).enrichment_progress
    progress.create_if_missing(
        raw.current("saved_tickets") if raw.has("saved_tickets") else None
    )
    batch = enrichment.enrich(raw.current("tickets"), raw.current("ticket_details"))
    merged = enrichment.merge_progress(progress.read(), batch, keep_saved=keep_saved)
    return progress.replace(merged).selectExpr(
        "id", "outcome AS action", *ENRICHMENT_SUMMARY_EXPRS
    )


def collect_enriched_resume(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    saves: int = NUM_CHECKPOINTS
) -> DataFrame:
    """Resume an interrupted enrichment run with checkpoints, and publish the complete ticket file.

    Resumes from the workspace's saved progress, falling back to the raw ``saved_tickets`` table and
    then to starting from scratch. The workspace's ``basic_tickets`` dataset is reused if it exists.
    """
    raw = RawTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    basic_tickets = workspace.dataset("basic_tickets", TICKET_SCHEMA)
    if not basic_tickets.exists():
        basic_tickets.replace(raw.current("tickets"))

    progress = workspace.enrichment_progress
    if not progress.is_readable():
        if raw.has("saved_tickets") and is_readable(raw.rows("saved_tickets")):
            progress.replace(raw.current("saved_tickets"))
        else:
            progress.clear()

    enriched = enrich_with_checkpoints(
        basic_tickets.read(), raw.current("ticket_details"), progress, saves
    )
    published = workspace.landed("enriched_tickets").replace(enriched)
    return published.selectExpr("id", "origin", "action", *ENRICHMENT_SUMMARY_EXPRS)


def reenrich_with_backup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Back up the enriched ticket file, then backfill the rows that still lack details.

    If the workspace has no such file, it is initialised from the raw ``saved_tickets`` table.
    """
    raw = RawTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    ticket_file = workspace.landed("enriched_tickets")
    if raw.has("saved_tickets"):
        ticket_file.create_if_missing(raw.rows("saved_tickets"))

    tickets = workspace.landed("enriched_tickets_backup").replace(ticket_file.read())
    details = raw.current("ticket_details")
    enriched = enrichment.enrich(
        tickets, details, skip_enriched=True, repeated_ids=True
    )
    rewritten = ticket_file.replace(enriched)
    return rewritten.selectExpr("id", "fetched_at", "action", *ENRICHMENT_SUMMARY_EXPRS)
