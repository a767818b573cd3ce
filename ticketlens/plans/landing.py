"""Jobs that write raw records to landing datasets."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.times import TimestampLike, is_at_or_after
from ticketlens.operators import pages
from ticketlens.operators.enrichment import INCLUDES, is_enriched
from ticketlens.operators.preparation import flatten_collections, parse_timestamps
from ticketlens.operators.ratings import label_answers, label_distribution
from ticketlens.operators.versions import get_updated_since, resolve_upserts
from ticketlens.plans.stages import quarantine_bad_records, get_upsert_target
from ticketlens.runtime import run_concurrently
from ticketlens.schemas import INT, LONG, TICKET_SCHEMA, build_schema
from ticketlens.sources.landing import land_entities
from ticketlens.sources.raw import RawTables
from ticketlens.sources.workspace import Workspace

PAGED_TICKET_SCHEMA = build_schema(TICKET_SCHEMA, page_id=LONG, position=INT)
VERSION_SUMMARY_COLUMNS = (
    "subject",
    "description",
    "status",
    "priority",
    "responder_id",
    "updated_at",
)


def land_all_entities(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    updated_since: TimestampLike | None = None,
    with_details: bool = True,
    includes: Collection[str] = INCLUDES,
) -> DataFrame:
    """Land tickets, contacts, agents and ratings as JSON and report input and output row counts."""
    raw = RawTables(spark, data_dir)
    landed_dfs = land_entities(
        raw, Workspace(spark, work_dir), updated_since, with_details, includes
    )
    augmented_conditions = {"satisfaction_ratings": F.isnotnull("rating_label")}
    if with_details:
        augmented_conditions["tickets"] = is_enriched()
    count_dfs = [
        entity_df.agg(
            F.expr("count(*) AS rows_landed"),
            F.count_if(augmented_conditions.get(entity, F.lit(False))).alias(
                "rows_augmented"
            ),
        ).select(
            F.lit(entity).alias("entity"),
            raw.rows(entity).selectExpr("count(*)").scalar().alias("rows_received"),
            "*",
        )
        for entity, entity_df in landed_dfs.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def ratings_collection_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land the labelled satisfaction ratings and return the label distribution."""
    raw = RawTables(spark, data_dir)
    ratings_df = label_answers(raw.current("satisfaction_ratings"))
    if not raw.rows("satisfaction_ratings").isEmpty():
        ratings_df = (
            Workspace(spark, work_dir)
            .landed("satisfaction_ratings")
            .replace(ratings_df)
        )
    return label_distribution(ratings_df)


def tickets_updated_since(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    updated_since: TimestampLike | None = "2024-10-01",
) -> DataFrame:
    """Export to JSON the tickets last updated at or after ``updated_since``."""
    changed_df = get_updated_since(
        RawTables(spark, data_dir).rows("tickets"), updated_since
    )
    landed_df = Workspace(spark, work_dir).landed("changed_tickets").replace(changed_df)
    return parse_timestamps(
        landed_df.select(
            "id", "subject", "status", "priority", "requester_id", "updated_at"
        )
    )


def ratings_created_since(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    created_since: TimestampLike | None = "2024-07-01",
    user_id: int | None = None,
) -> DataFrame:
    """Export labelled ratings to JSON from ``created_since`` onward, optionally for one user."""
    ratings_df = RawTables(spark, data_dir).rows("satisfaction_ratings")
    if user_id is not None:
        ratings_df = ratings_df.filter(F.col("user_id") == user_id)
    if created_since is not None:
        ratings_df = ratings_df.filter(is_at_or_after("created_at", created_since))
    recent_df = label_answers(ratings_df.dropDuplicates(["id"]))
    landed_df = Workspace(spark, work_dir).landed("recent_ratings").replace(recent_df)
    return parse_timestamps(landed_df).select(
        "id",
        "ticket_id",
        "user_id",
        "created_at",
        "rating_value",
        "rating_label",
        "feedback",
    )


def tickets_json_roundtrip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export all saved ticket rows as nested JSON, then read them back and summarise them."""
    saved_df = RawTables(spark, data_dir).rows("saved_tickets")
    exported_df = (
        Workspace(spark, work_dir).landed("exported_tickets").replace(saved_df)
    )
    return exported_df.selectExpr(
        "id",
        "fetched_at",
        "subject",
        "description",
        "created_at",
        "requester_email",
        "array_size(tags) AS tag_count",
        "array_size(map_keys(custom_fields)) AS field_count",
        "array_size(conversations) AS conversation_count",
        "try_element_at(conversations, -1).body_text AS last_message",
    )


def tickets_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert incremental pulls into the current-tickets table, initialised from the full pull.

    Only changed rows are written, in a single commit. Returns the whole merged table.
    """
    raw = RawTables(spark, data_dir)
    target = get_upsert_target(raw, Workspace(spark, work_dir))
    changes_df = target.upsert(
        resolve_upserts(target.read(), raw.rows("ticket_updates"))
    )
    actions_df = changes_df.select("id", "action")
    merged_df = target.read().join(actions_df, "id", "left").fillna({"action": "kept"})
    return parse_timestamps(
        merged_df.select("id", "action", *VERSION_SUMMARY_COLUMNS, "fetched_at")
    )


def ticket_pages_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest tickets from JSON API pages; quarantine bad pages and records with their raw text."""
    workspace = Workspace(spark, work_dir)
    parsed_df = pages.parse_pages(RawTables(spark, data_dir).current("ticket_pages"))
    target = workspace.dataset("paged_tickets", PAGED_TICKET_SCHEMA)
    valid_df, quarantined_df = run_concurrently(
        spark,
        lambda: target.replace(
            parsed_df.filter("problem IS NULL").select(PAGED_TICKET_SCHEMA.names)
        ),
        lambda: quarantine_bad_records(parsed_df, workspace),
    )
    report_df = valid_df.unionByName(quarantined_df, allowMissingColumns=True)
    ticket_columns = ("id", "subject", "status", "requester_id", "updated_at", "tags")
    return flatten_collections(
        parse_timestamps(
            report_df.select("page_id", "position", "problem", *ticket_columns)
        )
    )


def pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated pull reached its last page and, if not, where it stopped."""
    return pages.pull_outcomes(RawTables(spark, data_dir).rows("ticket_pages"))
