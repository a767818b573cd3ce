"""Enrich tickets with conversations, requester data and full descriptions, and track progress."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.skew import lookup_join
from ticketlens.schemas import (
    ENRICHED_TICKET_SCHEMA,
    REQUESTER_SCHEMA,
    ENRICHMENT_PROGRESS_SCHEMA,
    add_missing_columns,
)

INCLUDES = ("conversations", "requester")


def is_enriched() -> Column:
    """Return whether a ticket has messages or a requester email, and so needs no further fetch."""
    return F.expr(
        "coalesce(size(conversations) > 0, false) OR requester_email IS NOT NULL"
    )


def was_attempted() -> Column:
    """Like ``is_enriched``, but also true for an empty ``conversations`` array."""
    return F.expr("conversations IS NOT NULL OR requester_email IS NOT NULL")


def enrich(
    tickets: DataFrame,
    details: DataFrame,
    includes: Collection[str] = INCLUDES,
    *,
    skip_enriched: bool = False,
    repeated_ids: bool = False,
) -> DataFrame:
    """Update tickets with values from ``details``, which must be unique by id.

    Null detail fields keep the ticket's value, but a non-null requester overwrites all four
    requester columns. ``action`` records the result: ``applied``, ``no_details`` or, for already
    enriched rows when ``skip_enriched`` is set, ``skipped``. Set ``repeated_ids`` if ``tickets``
    may be skewed on id; rows that share an id are then distributed across several tasks.
    """
    unknown = set(includes) - set(INCLUDES)
    if unknown:
        raise ValueError(f"Cannot include {sorted(unknown)}; choose among {INCLUDES}.")

    tickets = add_missing_columns(tickets, ENRICHED_TICKET_SCHEMA)
    fields = ["description", "description_text", *includes]
    lookup = details.select("id", F.struct(*fields).alias("_details"))
    if repeated_ids:
        joined = lookup_join(tickets, lookup, "id")
    else:
        # Deduplication leaves both sides partitioned and sorted by id, so a sort-merge join needs
        # no extra shuffle or sort.
        joined = tickets.join(lookup.hint("merge"), "id", "left")

    action = F.expr("IF(_details IS NULL, 'no_details', 'applied')")
    if skip_enriched:
        action = F.when(is_enriched(), "skipped").otherwise(action)

    def merge_field(column: str, field: str, value_path: str) -> Column:
        condition = f"action = 'applied' AND _details.{field} IS NOT NULL"
        return F.expr(f"IF({condition}, _details.{value_path}, {column})")

    updates = {
        field: merge_field(field, field, field)
        for field in fields
        if field != "requester"
    }
    if "requester" in includes:
        for name in REQUESTER_SCHEMA.names:
            column = f"requester_{name}"
            updates[column] = merge_field(column, "requester", f"requester.{name}")
    return joined.withColumn("action", action).withColumns(updates).drop("_details")


def resume_point(listed: DataFrame, saved: DataFrame) -> DataFrame:
    """Return all saved rows plus the listed tickets that have not been saved yet."""
    unsaved = listed.join(saved.select("id"), "id", "left_anti")
    return saved.unionByName(unsaved, allowMissingColumns=True)


def pending_tickets(listed: DataFrame, saved: DataFrame) -> DataFrame:
    """Return the ids pending enrichment, with a ``reason``: ``not_saved`` or ``not_enriched``."""
    return (
        _join_progress(listed, saved)
        .filter("enriched IS NOT TRUE")
        .selectExpr("id", "IF(enriched IS NULL, 'not_saved', 'not_enriched') AS reason")
    )


def progress_counts(listed: DataFrame, saved: DataFrame) -> DataFrame:
    """Return a single row with counts of listed, saved, enriched and unmatched tickets."""
    return _join_progress(listed, saved).selectExpr(
        "count(is_listed) AS listed",
        "count(enriched) AS saved",
        "count_if(attempted) AS enriched_lenient",
        "count_if(enriched) AS enriched_strict",
        "count_if(enriched IS NULL) AS not_saved",
        "count_if(is_listed IS NULL) AS not_listed",
    )


def merge_progress(
    saved: DataFrame, batch: DataFrame, *, keep_saved: bool = False
) -> DataFrame:
    """Upsert a batch of newly enriched tickets into ``saved``. Both must be unique by id.

    The ``outcome`` of a new id is ``added``. A saved row is ``replaced`` only if it is not
    enriched, the batch row is enriched and ``keep_saved`` is false; otherwise it is ``kept``.
    Added tickets get an ``origin`` of ``new``; all others keep their saved ``origin``.
    """
    saved = add_missing_columns(saved, ENRICHMENT_PROGRESS_SCHEMA)

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        row = F.struct(*saved.columns).alias(name)
        enriched = is_enriched().alias(f"{name}_done")
        return add_missing_columns(df, saved.schema).select("id", row, enriched)

    outcome = F.expr(f"""CASE
        WHEN saved IS NULL THEN 'added'
        WHEN fresh_done AND NOT saved_done AND NOT {keep_saved} THEN 'replaced'
        ELSE 'kept'
    END""")
    origin = F.expr("IF(saved IS NULL, 'new', saved.origin)")
    merged_row = F.expr("IF(outcome = 'kept', saved, fresh)").withField(
        "origin", origin
    )
    return (
        pack_as_struct(saved, "saved")
        .join(pack_as_struct(batch, "fresh"), "id", "full")
        .withColumn("outcome", outcome)
        .select(merged_row.alias("winner"), "outcome")
        .select("winner.*", "outcome")
    )


def _join_progress(listed: DataFrame, saved: DataFrame) -> DataFrame:
    listed_ids = listed.select("id").distinct().selectExpr("id", "true AS is_listed")
    saved_status = add_missing_columns(saved, ENRICHED_TICKET_SCHEMA).select(
        "id", is_enriched().alias("enriched"), was_attempted().alias("attempted")
    )
    return listed_ids.join(saved_status, "id", "full")
