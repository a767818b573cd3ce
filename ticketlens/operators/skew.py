"""Joins and running aggregates that handle data skew."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.runtime import checkpoint

ROWS_PER_SALT = 5_000
MAX_SALTS = 100_000
MAX_HOT_KEYS = 1_000
# About 100 MB as a hash table of 64-bit keys.
MAX_BROADCAST_KEYS = 2_000_000
_KEY_RANGES = 32
_SAMPLES_PER_RANGE = 20
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def narrowed_to(
    table: DataFrame, batch: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Prefilter a large ``table`` by the integer keys in ``batch``, without a shuffle.

    For a small batch, a broadcast semi join drops unmatched rows during the scan. A few range
    predicates also cover the keys, which lets a table sorted by key skip most of its files. For
    a larger batch the table is returned unfiltered, so the caller must still apply its own join.
    """
    if batch.count() > max_keys:
        return table
    keys_df = batch.select(key).dropna()
    ranges = _compute_key_ranges(keys_df.toArrow()[key].to_numpy())
    range_filter = " OR ".join(
        f"({key} >= {low}L AND {key} <= {high}L)" for low, high in ranges
    )
    return table.filter(range_filter or "false").join(
        F.broadcast(keys_df), key, "left_semi"
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Left-join ``facts`` to a lookup table with a unique integer key, salting hot keys.

    Adaptive execution cannot split a skewed join when one side comes directly from an aggregation,
    as a deduplicated table does. So the most frequent keys are counted first. Each gets salts in
    proportion to its row count, assigned by input partition, and its lookup row is replicated
    once per salt. The other keys, each under 0.1% of a large table, are joined without salting.
    """
    counts_df = (
        facts.groupBy(key)
        .count()
        .filter(f"{key} IS NOT NULL AND count > {rows_per_salt}")
    )
    hot_keys = counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    salt_counts = {
        value: min(math.ceil(n / rows_per_salt), MAX_SALTS) for value, n in hot_keys
    }
    if not salt_counts:
        return facts.join(lookup, key, "left")

    map_entries = ", ".join(
        f"{value}L, {count}L" for value, count in salt_counts.items()
    )
    num_salts = f"IF({key} IN ({', '.join(map(str, salt_counts))}), map({map_entries})[{key}], 1)"
    salted_df = facts.selectExpr(
        "*", f"pmod(spark_partition_id(), {num_salts}) AS _salt"
    )
    replicated_df = lookup.selectExpr(
        "*", f"explode(sequence(0L, {num_salts} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Compute running aggregates per group in ``order``, spreading large groups across tasks.

    Each column ``c`` in ``sums`` or ``minima`` yields ``running_c``, up to and including the row,
    and ``overall_c`` for its whole group. ``order`` must be unique within each group.

    Rows are range-partitioned into similar sizes, splitting large groups, and each range is
    aggregated independently, then combined with the group's partial aggregates from other ranges.
    Only the first and last group of a range can span ranges, so at most two rows per range are
    broadcast. The input is checkpointed and then shuffled once.
    """
    direction = "DESC" if descending else "ASC"
    df = checkpoint(df)
    range_id = _range_partition_id(df, [*keys, *order])
    ranged_df = df.withColumn("_range", -range_id if descending else range_id)
    aggregates = {column: "sum" for column in sums} | {
        column: "min" for column in minima
    }
    range_keys = ", ".join(["_range", *keys])

    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    earlier = f"({partition} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    later = f"({partition} ORDER BY _range DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    partials_df = (
        ranged_df.groupBy("_range", *keys)
        .agg(*[F.expr(f"{func}({c}) AS {c}") for c, func in aggregates.items()])
        .selectExpr(
            f"struct({range_keys}) AS _piece",
            f"count(*) OVER {earlier} + count(*) OVER {later} AS _other_ranges",
            *[
                f"{func}({c}) OVER {earlier} AS _earlier_{c}"
                for c, func in aggregates.items()
            ],
            *[
                f"{func}({c}) OVER {later} AS _later_{c}"
                for c, func in aggregates.items()
            ],
        )
        .filter("_other_ranges > 0")
    )

    window = f"PARTITION BY {range_keys} ORDER BY {', '.join(f'{c} {direction}' for c in order)}"
    running_window = f"({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    full_window = f"({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    output_exprs = []
    for c, func in aggregates.items():
        running = _combine_aggregates_sql(
            func, f"_earlier_{c}", f"{func}({c}) OVER {running_window}"
        )
        overall = _combine_aggregates_sql(
            func, f"_earlier_{c}", f"{func}({c}) OVER {full_window}", f"_later_{c}"
        )
        output_exprs += [f"{running} AS running_{c}", f"{overall} AS overall_{c}"]
    return (
        ranged_df.selectExpr("*", f"struct({range_keys}) AS _piece")
        .join(F.broadcast(partials_df), "_piece", "left")
        .selectExpr(*df.columns, *output_exprs)
    )


def _range_partition_id(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a range id that increases with ``columns``, with about one per shuffle partition."""
    num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_interval = max(df.count() // (num_ranges * _SAMPLES_PER_RANGE), 1)
    key = F.struct(*columns)
    sample_df = df.filter(F.xxhash64(*columns) % sample_interval == 0).select(
        key.alias("key")
    )
    bounds_sql = f"filter(sort_array(collect_list(key)), (_, i) -> (i + 1) % {_SAMPLES_PER_RANGE} = 0)"
    bounds_df = sample_df.agg(F.expr(bounds_sql).alias("bounds"))
    bounds_json, count = bounds_df.select(
        F.to_json("bounds", _TIMESTAMP_OPTIONS), F.size("bounds")
    ).first()
    bounds = F.from_json(
        F.lit(bounds_json), bounds_df.schema["bounds"].dataType, _TIMESTAMP_OPTIONS
    )

    def bisect_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    strides = [2**bit for bit in range(count.bit_length(), -1, -1)]
    return F.aggregate(F.lit(strides), F.lit(0), bisect_step)


def _compute_key_ranges(keys: np.ndarray) -> list[tuple[int, int]]:
    """Return up to ``_KEY_RANGES`` ranges that cover all keys, split at the largest gaps."""
    keys = np.unique(keys)
    gap_indices = np.argsort(-np.diff(keys.astype(float)))[: _KEY_RANGES - 1]
    return [
        (part[0], part[-1])
        for part in np.split(keys, np.sort(gap_indices) + 1)
        if len(part)
    ]


def _combine_aggregates_sql(func: str, *partials: str) -> str:
    if func == "min":
        return f"least({', '.join(partials)})"
    return " + ".join(f"coalesce({partial}, 0)" for partial in partials)
