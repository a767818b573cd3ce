"""Deterministic sampling, train/test splits and cross-validation folds.

Rows are assigned by a seeded hash of their key, so results depend only on the set of rows and not
on row order, file layout or task retries.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
TEST_FOLD = 0
_BUCKET_BITS = 10
_MOST_ROWS_PER_SORT = 1_000_000


class _BucketRank(NamedTuple):
    """A row's rank within a hash bucket of its stratum, with that bucket's row count."""

    stratum: Hashable
    bucket: int
    rank: int
    bucket_rows: int


@dataclass(frozen=True)
class Split:
    """Rows with a ``fold`` column: 0 for the test set, and 1 upward for the training folds.

    ``sizes`` holds each stratum's row count per fold, and ``fold`` is the assignment expression.
    """

    rows: DataFrame
    fold: Column
    sizes: dict[Hashable, list[int]]

    @property
    def totals(self) -> dict[Hashable, int]:
        """Each stratum's row count before the split."""
        return {stratum: sum(sizes) for stratum, sizes in self.sizes.items()}

    @property
    def side(self) -> Column:
        """A ``train`` or ``test`` label for any DataFrame with the key and stratum columns."""
        return F.when(self.fold == TEST_FOLD, "test").otherwise("train")

    def held_out(self, fold: int = TEST_FOLD) -> DataFrame:
        """Return the test rows, or the rows of the given training fold."""
        return self.rows.filter(f"fold = {fold}")

    def training(self, without: int = TEST_FOLD) -> DataFrame:
        """Return the training rows, optionally excluding one fold."""
        return self.rows.filter(f"fold NOT IN ({TEST_FOLD}, {without})")

    def training_counts(self, without: int = TEST_FOLD) -> dict[Hashable, int]:
        """Return the row count of each stratum present in ``training(without)``."""
        counts = {
            stratum: sum(
                n for fold, n in enumerate(sizes) if fold not in (TEST_FOLD, without)
            )
            for stratum, sizes in self.sizes.items()
        }
        return {stratum: count for stratum, count in counts.items() if count}


def sample_rows(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer."""
    return df.orderBy(_hash_key(key, seed), key).limit(size)


def split_rows(
    df: DataFrame,
    key: str,
    stratum: str | None = None,
    *,
    test_share: float = TEST_SHARE,
    folds: int = FOLDS,
    seed: int = SEED,
) -> Split:
    """Hold out ``test_share`` of each stratum, rounded up, and split the rest into equal folds.

    ``key`` is a unique integer column and ``stratum`` a non-null, low-cardinality class label. Each
    stratum keeps at least one training row. Sizes are exact without a global sort: progressively
    finer hash histograms locate each fold boundary until its bucket is small enough to rank.
    This scans the keys at least twice, so pass a cached or checkpointed DataFrame.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}.")
    label = F.col(stratum) if stratum else F.lit("all")
    key_hash = _hash_key(key, seed)
    hashes_df = df.select(label.alias("stratum"), key_hash.alias("draw"))
    histograms = _build_hash_histograms(hashes_df, 64 - _BUCKET_BITS)
    sizes = {
        n: _fold_sizes(sum(h.values()), test_share, folds)
        for n, h in histograms.items()
    }
    boundaries = {
        (name, fold): _locate(name, histograms[name], rank)
        for name, counts in sizes.items()
        for fold, rank in enumerate(accumulate(counts[:-1]))
        if counts[fold]
    }
    thresholds = dict(
        zip(
            boundaries,
            _get_hashes_at_ranks(
                hashes_df, list(boundaries.values()), 64 - _BUCKET_BITS
            ),
        )
    )

    assignment = F.lit(folds)
    for (name, fold), threshold in reversed(thresholds.items()):
        assignment = F.when((label == name) & (key_hash <= threshold), fold).otherwise(
            assignment
        )
    return Split(df.withColumn("fold", assignment), assignment, sizes)


def _hash_key(key: str, seed: int) -> Column:
    # For a given seed, xxhash64 is collision-free on 64-bit integers.
    return F.expr(f"xxhash64({seed}, bigint({key}))")


def _fold_sizes(row_count: int, test_share: float, folds: int) -> list[int]:
    test_size = min(math.ceil(row_count * Fraction(str(test_share))), row_count - 1)
    base_size, remainder = divmod(row_count - test_size, folds)
    return [test_size, *(base_size + (fold < remainder) for fold in range(folds))]


def _build_hash_histograms(
    hashes_df: DataFrame, low_bits: int
) -> dict[Hashable, dict[int, int]]:
    """Count rows per stratum and bucket, grouping hashes that differ only in their ``low_bits``."""
    counts_df = hashes_df.groupBy("stratum", F.shiftright("draw", low_bits)).count()
    histograms = defaultdict(dict)
    for stratum, bucket, count in sorted(counts_df.collect()):
        histograms[stratum][bucket] = count
    return histograms


def _locate(stratum: Hashable, histogram: dict[int, int], rank: int) -> _BucketRank:
    """Convert an overall rank in a histogram to a bucket and a rank within that bucket."""
    offsets = [0, *accumulate(histogram.values())]
    i = bisect_left(offsets, rank) - 1
    return _BucketRank(
        stratum, list(histogram)[i], rank - offsets[i], offsets[i + 1] - offsets[i]
    )


def _get_hashes_at_ranks(
    df: DataFrame, positions: list[_BucketRank], low_bits: int
) -> list[int]:
    """Return the hash at each position, recursively splitting buckets too large to sort."""
    if not positions:
        return []
    _, buckets, ranks, sizes = zip(*positions)
    bucketed_df = df.withColumn("bucket", F.shiftright("draw", low_bits))
    candidates_df = bucketed_df.filter(F.col("bucket").isin(*set(buckets)))
    if max(sizes) > _MOST_ROWS_PER_SORT and low_bits >= _BUCKET_BITS:
        histograms = _build_hash_histograms(candidates_df, low_bits - _BUCKET_BITS)
        refined = []
        for stratum, bucket, rank, _ in positions:
            counts = {
                b: n
                for b, n in histograms[stratum].items()
                if b >> _BUCKET_BITS == bucket
            }
            refined.append(_locate(stratum, counts, rank))
        return _get_hashes_at_ranks(df, refined, low_bits - _BUCKET_BITS)

    rank_sql = "row_number() OVER (PARTITION BY stratum, bucket ORDER BY draw) AS rank"
    ranked_df = candidates_df.selectExpr("*", rank_sql).filter(
        F.col("rank").isin(*set(ranks))
    )
    hashes = {
        (row.stratum, row.bucket, row.rank): row.draw for row in ranked_df.collect()
    }
    return [hashes[position[:3]] for position in positions]
