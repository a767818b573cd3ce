"""Skew-aware exact deduplication in pure Spark SQL.

A Misra-Gries summary selects at most ``counters`` candidate digests, including every digest that
occurs in more than ``1 / (counters + 1)`` of the rows. An exact count verifies these heavy hitters
and picks the id to keep for each. The result is broadcast, so their duplicates are resolved
without a shuffle. All remaining groups are guaranteed to be small and are shuffled by digest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.tables import materialise

DEFAULT_NUM_COUNTERS = 4096
_SUMMARIES_PER_MERGE = 64


def mark_exact_duplicates(
    docs_df: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Group documents with identical text and mark which to keep.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts of any length must match exactly; null is treated as empty. The largest ``doc_id`` in each
    group is kept, and a null id only if there is no other. Rows with the same id and text are all
    counted and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    digests_df = materialise(docs_df.select("doc_id", _text_digest()))
    skewed_df, non_skewed_df = _split_heavy_hitters(
        digests_df, _aggregate_heavy_hitters(digests_df, counters)
    )
    digest_window = Window.partitionBy("digest")
    non_skewed_df = non_skewed_df.withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return skewed_df.unionByName(non_skewed_df).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return one row per text, with all columns, as chosen by :func:`mark_exact_duplicates`."""
    heavy_hitters_df = _aggregate_heavy_hitters(
        materialise(docs_df.select("doc_id", _text_digest())), counters
    )
    hashed_df = docs_df.select(F.struct("*").alias("row"), "doc_id", _text_digest())
    candidates_df = hashed_df.join(heavy_hitters_df, "digest", "left").filter(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    rank = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    )
    return (
        candidates_df.select("row", rank.alias("rank"))
        .filter("rank = 1")
        .select("row.*")
    )


def find_frequent_values(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Compute a column's Misra-Gries summary: at most ``counters`` rows of ``value, count``.

    Counts are never overestimated, and are underestimated by at most ``1 / (counters + 1)`` of the
    total row count. Per-partition summaries are merged by tree aggregation (Agarwal et al., 2012).
    """
    summary_df = df.select(
        F.spark_partition_id().alias("node"),
        F.col(column).alias("value"),
        F.lit(1).alias("count"),
    )
    max_node_id = summary_df.agg(F.max("node")).first()[0] or 0
    summary_df = _merge_summaries(summary_df, counters)
    while max_node_id:
        max_node_id //= _SUMMARIES_PER_MERGE
        regrouped_df = summary_df.withColumn(
            "node", F.expr(f"node DIV {_SUMMARIES_PER_MERGE}")
        )
        summary_df = _merge_summaries(regrouped_df, counters)
    return summary_df.drop("node")


def _merge_summaries(summaries_df: DataFrame, counters: int) -> DataFrame:
    """Sum each node's counts, then decrement them so that at most ``counters`` remain positive."""
    counts_df = (
        summaries_df.repartition("node")
        .groupBy("node", "value")
        .agg(F.sum("count").alias("sum"))
    )
    rank_window = Window.partitionBy("node").orderBy(F.desc("sum"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.coalesce(
        F.nth_value("sum", counters + 1).over(unbounded_window), F.lit(0)
    )
    decremented_df = counts_df.select(
        "node", "value", (F.col("sum") - decrement).alias("count")
    )
    return decremented_df.filter("count > 0")


def _aggregate_heavy_hitters(digests_df: DataFrame, counters: int) -> DataFrame:
    """Return ``digest, keep_id, group_size`` for at most ``counters`` verified heavy hitters."""
    candidates_df = find_frequent_values(digests_df, "digest", counters).selectExpr(
        "value AS digest"
    )
    verified_df = (
        digests_df.join(F.broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, digests_df.count() // (counters + 1)))
    )
    return F.broadcast(materialise(verified_df))


def _split_heavy_hitters(
    digests_df: DataFrame, heavy_hitters_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return digests_df.join(heavy_hitters_df, "digest"), digests_df.join(
        heavy_hitters_df, "digest", "left_anti"
    )


def _text_digest() -> Column:
    return F.unhex(
        F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    ).alias("digest")
