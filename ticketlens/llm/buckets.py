"""Compare members of locality-sensitive hashing (LSH) buckets without materialising all pairs.

Each bucket is split into *blocks* of bounded size, and a *tile* is one block or a pair of blocks.
Tiles are distributed across tasks, which compare their members in memory. This spreads skewed
buckets over many tasks, so bucket size needs no cap. Each pair is counted only in the first hash
table in which it collides.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.batches import (
    lengths_to_offsets,
    find_group_offsets,
    column_to_numpy,
    iter_chunk_ranges,
    concat_ranges,
)
from ticketlens.llm.tables import (
    prepare_lookup,
    materialise,
    replicate_rows,
    repartition_and_sort,
)

BUCKET_KEYS = ["table", "bucket"]
TILE_KEYS = [*BUCKET_KEYS, "low_block", "high_block"]
_BYTES_PER_CHUNK = 2**22


def filter_candidate_buckets(keys_df: DataFrame) -> DataFrame:
    """Keep the ``(table, bucket, node)`` rows whose bucket has more than one member.

    Adds ``members`` (the bucket size) and ``pivot`` (its smallest node). The result is checkpointed.
    """
    bucket_stats_df = keys_df.groupBy(*BUCKET_KEYS).agg(
        F.count("*").alias("members"), F.min("node").alias("pivot")
    )
    return materialise(
        keys_df.join(prepare_lookup(bucket_stats_df.filter("members > 1")), BUCKET_KEYS)
    )


def build_pivot_tiles(members_df: DataFrame, block_rows: int) -> DataFrame:
    """Build single-block tiles, replicating each bucket's pivot to all of its tiles."""
    num_blocks = _block_count("members", block_rows)
    num_replicas = F.when(F.expr("node = pivot"), num_blocks).otherwise(1)
    block = (_assign_block(num_blocks) + F.col("repeat")) % num_blocks
    replicated_df = replicate_rows(
        members_df.withColumn("joins", num_replicas), "joins"
    )
    return replicated_df.withColumns(
        dict.fromkeys(("block", "low_block", "high_block"), block)
    )


def build_cross_component_tiles(members_df: DataFrame, block_rows: int) -> DataFrame:
    """Build tiles covering all pairs in a bucket except those within its largest ``component``.

    Members of that component (``insiders``) are paired only with other members, so work is linear
    in the size of a large known component. A null ``component`` means the member is unassigned.
    """
    largest_components_df = (
        members_df.filter("component IS NOT NULL")
        .groupBy(*BUCKET_KEYS, "component")
        .count()
        .filter("count > 1")
        .groupBy(*BUCKET_KEYS)
        .agg(F.max(F.struct("count", "component")).alias("top"))
        .selectExpr(*BUCKET_KEYS, "top.component AS largest", "top.count AS insiders")
    )
    with_counts_df = (
        members_df.join(prepare_lookup(largest_components_df), BUCKET_KEYS, "left")
        .fillna(0, ["insiders"])
        .withColumn("outsiders", F.expr("members - insiders"))
    )
    num_component_blocks, num_other_blocks = (
        _block_count(count_col, block_rows) for count_col in ("insiders", "outsiders")
    )
    in_largest_component = F.expr("component = largest")
    with_blocks_df = with_counts_df.filter("outsiders > 0").withColumns(
        {
            "block": F.when(
                in_largest_component,
                num_other_blocks + _assign_block(num_component_blocks),
            ).otherwise(_assign_block(num_other_blocks)),
            "partners": F.when(in_largest_component, num_other_blocks).otherwise(
                num_other_blocks + num_component_blocks
            ),
        }
    )
    return replicate_rows(materialise(with_blocks_df), "partners").withColumns(
        {
            "low_block": F.least("block", "repeat"),
            "high_block": F.greatest("block", "repeat"),
        }
    )


def sort_tiles(members_df: DataFrame) -> DataFrame:
    """Repartition members by tile and sort them as :func:`iter_candidate_pairs` expects."""
    return repartition_and_sort(members_df, TILE_KEYS, "block", "node")


def iter_candidate_pairs(
    tiles: pa.RecordBatch, bytes_per_row: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of candidate row index pairs from a batch of complete tiles.

    Pairs within the same ``component`` are skipped. ``bytes_per_row`` is the memory a comparison
    needs per row; larger values produce smaller chunks.
    """
    row_indices = np.arange(len(tiles))
    components = column_to_numpy(tiles, "component")
    is_single_block = column_to_numpy(tiles, "low_block") == column_to_numpy(
        tiles, "high_block"
    )
    candidate_starts = np.where(
        is_single_block,
        row_indices + 1,
        _get_group_end_offsets(tiles, [*TILE_KEYS, "block"]),
    )
    candidate_counts = _get_group_end_offsets(tiles, TILE_KEYS) - candidate_starts
    for start, end in iter_chunk_ranges(
        lengths_to_offsets(candidate_counts), _BYTES_PER_CHUNK // bytes_per_row
    ):
        left = np.repeat(row_indices[start:end], candidate_counts[start:end])
        right = concat_ranges(candidate_starts[start:end], candidate_counts[start:end])
        is_cross_component = components[left] != components[right]
        yield left[is_cross_component], right[is_cross_component]


def filter_first_collisions(
    tiles: pa.RecordBatch, hash_keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collide in an earlier hash table, given ``hash_keys[table, row]``."""
    table_ids = column_to_numpy(tiles, "table")
    for earlier_table in range(table_ids[left].max(initial=0)):
        keep_mask = (table_ids[left] <= earlier_table) | (
            hash_keys[earlier_table][left] != hash_keys[earlier_table][right]
        )
        left, right = left[keep_mask], right[keep_mask]
        if not len(left):
            break
    return left, right


def _block_count(count_col: str, block_rows: int) -> Column:
    return F.ceil(F.col(count_col) / block_rows)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _get_group_end_offsets(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    offsets = find_group_offsets(batch, keys)
    return np.repeat(offsets[1:], np.diff(offsets))
