"""Deduplicate record versions and resolve upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.times import TimestampLike, is_at_or_after, parse_instant
from ticketlens.operators.skew import narrowed_to
from ticketlens.schemas import TICKET_VERSION_SCHEMA, add_missing_columns


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order`` columns, treating nulls as oldest.

    Spark runs a filter on the first row number as a group limit before the shuffle, so each
    input task emits one row per key however many duplicates a hot key has. Unlike ``max_by`` over
    a struct, this also allows column pruning at the scan.
    """
    order_sql = ", ".join(f"{column} DESC NULLS LAST" for column in order)
    rank_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_sql})"
    )
    return df.selectExpr("*", f"{rank_sql} AS _rank").filter("_rank = 1").drop("_rank")


def get_latest_fetch(df: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each ``id``."""
    return get_latest_records(df, ["id"], ["fetched_at"])


def get_latest_fetch_where(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows of ``get_latest_fetch`` that satisfy ``condition``.

    A non-matching row may supersede an older matching one, so it cannot be filtered out before
    deduplication. Instead, only its id and fetch time are shuffled.
    """
    payload = F.when(condition, F.struct(*df.columns)).alias("content")
    latest_df = get_latest_fetch(df.select("id", "fetched_at", payload))
    return latest_df.filter("content IS NOT NULL").select("content.*")


def get_updated_since(tickets: DataFrame, bound: TimestampLike | None) -> DataFrame:
    """Return each ticket's latest fetch, filtered to ``updated_at >= bound`` if a bound is set."""
    if bound is None:
        return get_latest_fetch(tickets)
    return get_latest_fetch_where(tickets, is_at_or_after("updated_at", bound))


def resolve_upserts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return updates that are their ticket's latest version, marked ``inserted`` or ``updated``.

    The latest ``updated_at`` wins, with invalid values treated as oldest. Ties are broken by later
    fetch, then by ``source`` priority (update, page record, landed row), and then by later page
    and position. Input order and duplicates therefore have no effect, and a stale row never wins.
    In ``updates``, ``source`` defaults to ``update``. Only the key and version columns of
    ``target`` are read.
    """
    updates = add_missing_columns(updates, TICKET_VERSION_SCHEMA).fillna(
        {"source": "update"}
    )
    existing_df = add_missing_columns(target, TICKET_VERSION_SCHEMA).selectExpr(
        "id",
        "updated_at",
        "fetched_at",
        "source",
        "page_id",
        "position",
        "false AS _is_update",
    )
    versions_df = updates.selectExpr("*", "true AS _is_update").unionByName(
        narrowed_to(existing_df, updates, "id"), allowMissingColumns=True
    )
    priority = F.expr("CASE source WHEN 'update' THEN 2 WHEN 'page' THEN 1 ELSE 0 END")
    sort_key = F.struct(
        parse_instant("updated_at"),
        "fetched_at",
        priority,
        "page_id",
        "position",
        "_is_update",
    )
    latest_df = versions_df.groupBy("id").agg(
        F.max_by(
            F.when(F.col("_is_update"), F.struct(*updates.columns)), sort_key
        ).alias("winner"),
        F.expr("IF(bool_and(_is_update), 'inserted', 'updated') AS action"),
    )
    return latest_df.filter("winner IS NOT NULL").select("winner.*", "action")
