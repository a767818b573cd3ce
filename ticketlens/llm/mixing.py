"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target determines the expected number of copies of each of its documents, e.g. 1.3. The
integer part is always included. The fractional parts, measured in words, are paired, and mass is
transferred randomly within each pair until one document is fully selected or rejected. This
preserves each document's expected count and the source's total. Small groups are rounded in
parallel, and each passes its one unresolved fraction up a reduction tree. The final fraction is
rounded to the nearest integer, so a source deviates from its target by at most half a document.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlens.llm.batches import (
    find_group_offsets,
    column_to_numpy,
    to_unit_interval,
    rebatch_by_group,
)
from ticketlens.llm.tables import (
    prepare_lookup,
    materialise,
    replicate_rows,
    row_hash,
    repartition_and_sort,
    replicate_documents,
    to_valid_utf8,
)
from ticketlens.llm.words import WORD_PATTERN
from ticketlens.operators.skew import running_totals
from ticketlens.schemas import create_small_dataframe

Weights = Mapping[str | None, float] | Sequence[float]

_IDENTITY_COLUMNS = ("doc_id", "source", "text")
_TREE_NODE_KEYS = ("source_key", "node")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is
    capped at ``max_epochs`` times the source's word count, and the excess is redistributed.
    ``weights`` is either a mapping from source to weight (zero if absent), or a sequence assigned
    round-robin to the sources in code-point order, nulls last.

    Returns ``doc_id, row_hash, source, size, source_size, target, found, copies``. Rows with the
    same id, source and text are grouped into one entry: ``found`` is their row count and
    ``copies`` is their total number of copies. Null sources and ids are treated as regular values.
    Null or empty texts have size 0 and no copies, and long texts are never split. Other columns
    are ignored, and empty input produces empty output. Ties are broken by hash, so the result is
    deterministic for the same rows and ``seed``.
    """
    if fan_in < 2 or budget < 0 or max_epochs < 0:
        raise ValueError(
            "fan_in must be at least 2, and budget and max_epochs not negative."
        )
    word_count = (
        F.regexp_count(to_valid_utf8(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    entries = materialise(
        docs.select("doc_id", row_hash(_IDENTITY_COLUMNS), "source", word_count)
        .groupBy("doc_id", "row_hash", "source", "size")
        .agg(F.count("*").alias("found"))
    )
    sources = entries.groupBy("source").agg(
        F.sum(F.col("size") * F.col("found")).alias("source_size"),
        F.count("*").alias("nodes"),
    )
    sources = _with_targets(
        materialise(_with_weights(sources, weights)), budget, max_epochs
    )
    sources = prepare_lookup(
        sources.withColumnRenamed("source", "name").withColumn(
            "source_key", F.monotonically_increasing_id()
        )
    )
    fractions = (
        entries.join(sources, F.expr("source <=> name"))
        .selectExpr("*", "IF(size = 0, 0, found * (target / source_size)) AS expected")
        .selectExpr(
            "struct(doc_id, row_hash, source, size, source_size, target, found) AS entry",
            "floor(expected) AS certain",
            "(expected - floor(expected)) * size AS mass",
            "size",
            "source_key",
            "nodes",
            f"pmod(xxhash64(row_hash, {seed}), nodes) AS node",
        )
    )
    return _round_hierarchically(fractions, seed, fan_in).selectExpr(
        "entry.*", "certain + IF(2 * mass > size, 1, 0) AS copies"
    )


def count_sampled_words(plan: DataFrame) -> DataFrame:
    """Expand a plan to one row per input row, with the sampled word count in ``taken``.

    Returns ``doc_id, size, source_size, target, taken, source, copies``.
    """
    copies_expr = "copies DIV found + IF(repeat < copies % found, 1, 0)"
    return replicate_rows(plan, "found").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"size * ({copies_expr}) AS taken",
        "source",
        f"{copies_expr} AS copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` the planned number of times, preserving all columns."""
    return replicate_documents(docs, plan, _IDENTITY_COLUMNS)


def pivotal_round(sizes: list[int], masses: list[float], draws: list[float]) -> int:
    """Round all but one of ``masses`` in place to 0 or their size; return the unresolved index."""
    pivot = 0
    for i in range(1, len(sizes)):
        total = masses[pivot] + masses[i]
        upper = min(sizes[pivot], total)
        lower = max(0.0, total - sizes[i])
        pivot_receives = draws[i] * (upper - lower) < masses[pivot] - lower
        receiver, donor = (pivot, i) if pivot_receives else (i, pivot)
        masses[receiver] = min(float(sizes[receiver]), total)
        masses[donor] = total - masses[receiver]
        pivot = donor if total >= sizes[receiver] else receiver
    return pivot


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    if isinstance(weights, Mapping):
        schema = StructType.fromDDL("name string, weight double")
        weight_lookup = create_small_dataframe(
            sources.sparkSession, zip(weights, values), schema
        )
        joined = sources.join(
            F.broadcast(weight_lookup), F.expr("source <=> name"), "left"
        )
        return joined.drop("name").fillna(0.0, ["weight"])
    with_sort_keys = sources.selectExpr("*", "source IS NULL AS unnamed", "1 AS one")
    ranked = running_totals(with_sort_keys, [], ["unnamed", "source"], sums=["one"])
    weight_index = ((F.col("running_one") - 1) % len(values)).cast("int")
    return ranked.select(*sources.columns, F.lit(values)[weight_index].alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's target word count using water-filling.

    The words per unit of weight increase until uncapped sources use up the remaining budget.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        capped = weight * level > cap
        remaining = F.sum("source_size") * budget - F.sum(
            F.when(capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def _round_hierarchically(fractions: DataFrame, seed: int, fan_in: int) -> DataFrame:
    resolved = []
    for level in count():
        num_parents = F.ceil(F.col("nodes") / fan_in)
        draw = F.xxhash64("entry.row_hash", F.lit(seed), F.lit(level))
        grouped = fractions.withColumns(
            {
                "nodes": num_parents,
                "node": F.col("node") % num_parents,
                "draw": draw,
                "open": F.lit(False),
            }
        )
        # Sort by descending size so the unresolved fraction tends to belong to a small document.
        ordered = repartition_and_sort(
            grouped, _TREE_NODE_KEYS, F.desc("size"), "entry.row_hash"
        )
        rounded = materialise(ordered.mapInArrow(_round_nodes, ordered.schema))
        resolved.append(rounded.filter("NOT open OR nodes = 1"))
        fractions = rounded.filter("open AND nodes > 1")
        if not fractions.count():
            return reduce(DataFrame.union, resolved)


def _round_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TREE_NODE_KEYS):
        sizes = batch["size"].to_pylist()
        masses = batch["mass"].to_pylist()
        draws = to_unit_interval(
            column_to_numpy(batch, "draw").view(np.uint64)
        ).tolist()
        unresolved = np.zeros(len(batch), bool)
        for start, end in pairwise(find_group_offsets(batch, _TREE_NODE_KEYS)):
            node_masses = masses[start:end]
            unresolved[
                start + pivotal_round(sizes[start:end], node_masses, draws[start:end])
            ] = True
            masses[start:end] = node_masses
        columns = dict(
            zip(batch.schema.names, batch.columns), mass=masses, open=unresolved
        )
        yield pa.record_batch(columns, schema=batch.schema)
