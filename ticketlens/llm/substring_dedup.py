"""Deduplicate substrings by merging per-shard Burrows-Wheeler transforms (BWT).

A single BWT of the whole corpus would need a cluster-wide pass for every refinement step. However,
two suffixes only need comparing if their first windows are equal, and equal windows share an anchor
(see ``anchors``). The suffixes are therefore partitioned by anchor:

1. Count anchors. A segment with a unique anchor cannot contain duplicates and is not shuffled.
2. Shuffle the remaining segments by anchor and split them into shards. Transform each shard, merge
   shards that share anchors (see ``bwt``), and mark all but the earliest window in each interval of
   equal windows as duplicates.
3. Salt hot anchors to spread them over many merges. The first occurrences within each salt are then
   compared across salts by SHA-256, so no duplicates are missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm import bwt
from ticketlens.llm.anchors import AnchoredSegments, split_into_segments
from ticketlens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_binary_buffers,
    find_group_offsets,
    mix64,
    column_to_numpy,
    get_parent_indices,
    iter_chunk_ranges,
    concat_ranges,
    split_text_batches,
    rebatch_by_group,
)
from ticketlens.llm.tables import (
    prepare_lookup,
    materialise,
    repartition_and_sort,
    to_valid_utf8,
)

MAX_SALTED_ANCHORS = 2**20
_SAMPLES_PER_SALT = 64
_MOST_STRETCHES_PER_MERGE = 10_000
_SHARD_SYMBOLS = 2**15
_SHARDS_PER_MERGE = 2
_TEXT_BYTES_PER_CHUNK = 2**20
# Composite key that orders and uniquely identifies documents.
_DOCUMENT_KEYS = ["rank", "variant"]
_MERGE_KEYS = ["anchor", "salt"]


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, stretches_per_salt: int = 4096
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id, n_bytes, spans, kept_bytes`` per input row.

    A byte of a UTF-8 text is removed if it lies in a substring of ``length`` bytes that also occurs
    earlier, either in a document with a smaller id or in the same document. Substrings may overlap,
    never cross document boundaries and are matched against the original input. ``spans`` lists the
    maximal removed ranges as ``start, stop``. ``kept_bytes`` holds the remaining bytes, and may
    begin or end in the middle of a character.

    Null texts are treated as empty, and texts are never truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as
    one document and get the same result. Other columns are ignored, and empty input produces empty
    output.
    """
    if not 2 <= length <= _SHARD_SYMBOLS // 2 or stretches_per_salt < 1:
        raise ValueError(
            f"Need a length from 2 to {_SHARD_SYMBOLS // 2} and a positive salt size."
        )
    rows, texts = _rank_documents(docs)
    salts = docs.sparkSession.sparkContext.broadcast(
        _estimate_salt_counts(texts, length, stretches_per_salt)
    )
    singletons = prepare_lookup(_find_unique_anchor_segments(texts, length))
    segments = texts.join(singletons, _DOCUMENT_KEYS, "left").mapInArrow(
        partial(_extract_shared_segments, length, salts),
        "anchor long, salt long, rank long, variant long, start long, text binary",
    )
    runs = materialise(
        repartition_and_sort(
            segments, _MERGE_KEYS, *_DOCUMENT_KEYS, "start"
        ).mapInArrow(
            partial(_merge_shards, length),
            "rank long, variant long, start long, windows long, unsettled binary",
        )
    )
    duplicates = runs.filter("unsettled IS NULL").drop("unsettled")
    spans = _merge_repeated_spans(
        duplicates.union(_find_cross_salt_duplicates(runs, length)), length
    )
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    return (
        rows.join(prepare_lookup(spans), _DOCUMENT_KEYS, "left")
        .select("doc_id", "text", F.coalesce("spans", empty_spans).alias("spans"))
        .select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            "spans",
            F.arrow_udf(_remove_spans, "binary")("text", "spans").alias("kept_bytes"),
        )
    )


def _rank_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their corpus sort keys, and the deduplicated documents.

    In the common case of unique ids, this skips both the tie-breaking hash and the text shuffle.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank")
    num_duplicate_ids = docs.groupBy(rank).count().filter("count > 1").count()
    variant = (
        F.xxhash64(to_valid_utf8()) if num_duplicate_ids else F.lit(0).cast("long")
    )
    rows = docs.select(
        "doc_id", rank, variant.alias("variant"), to_valid_utf8().alias("text")
    )
    return rows, (
        rows.dropDuplicates(_DOCUMENT_KEYS) if num_duplicate_ids else rows
    ).drop("doc_id")


def _extract_anchors(texts: DataFrame, length: int, one_in: int = 1) -> DataFrame:
    return texts.mapInArrow(
        partial(_list_anchors, length, one_in),
        "anchor long, rank long, variant long, number long, uses long",
    )


def _find_unique_anchor_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return a per-document bitset of the segments whose anchor occurs only once."""
    location_aggs = [
        F.max(column).alias(column) for column in (*_DOCUMENT_KEYS, "number")
    ]
    return (
        _extract_anchors(texts, length)
        .groupBy("anchor")
        .agg(F.sum("uses").alias("uses"), *location_aggs)
        .filter("uses = 1")
        .select(*_DOCUMENT_KEYS, "number")
        .repartition(*_DOCUMENT_KEYS)
        .groupBy(*_DOCUMENT_KEYS, F.expr("number DIV 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number % 64)))").alias("bits"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.collect_list(F.struct("word", "bits")).alias("lone"))
    )


def _estimate_salt_counts(
    texts: DataFrame, length: int, stretches_per_salt: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hot anchors and the number of salts each needs.

    Counts are estimated from a sample, which affects partitioning but not the result.
    """
    one_in = max(stretches_per_salt // _SAMPLES_PER_SALT, 1)
    hot_anchors = (
        _extract_anchors(texts, length, one_in)
        .groupBy("anchor")
        .agg(F.ceil(F.count("*") * one_in / stretches_per_salt).alias("salts"))
        .filter("salts > 1")
        .orderBy(F.desc("salts"), "anchor")
        .limit(MAX_SALTED_ANCHORS)
        .toArrow()
        .sort_by("anchor")
    )
    return hot_anchors["anchor"].to_numpy(), hot_anchors["salts"].to_numpy()


def _find_cross_salt_duplicates(runs: DataFrame, length: int) -> DataFrame:
    """Find windows that occur first within their salt but appear earlier in another salt."""
    windows = (
        runs.filter("unsettled IS NOT NULL")
        .selectExpr("*", "explode(sequence(0, int(windows) - 1)) AS shift")
        .selectExpr(
            *_DOCUMENT_KEYS,
            "start + shift AS start",
            f"unhex(sha2(substring(unsettled, shift + 1, {length}), 256)) AS digest",
        )
    )
    occurrence_rank = F.rank().over(
        Window.partitionBy("digest").orderBy(*_DOCUMENT_KEYS, "start")
    )
    duplicates = windows.withColumn("order", occurrence_rank).filter("order > 1")
    return duplicates.selectExpr(*_DOCUMENT_KEYS, "start", "1L AS windows")


def _merge_repeated_spans(duplicates: DataFrame, length: int) -> DataFrame:
    """Merge each document's runs of duplicate windows into maximal byte ranges."""
    window_spec = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    is_span_start = F.coalesce(
        F.col("start") > F.lag("stop").over(window_spec), F.lit(True)
    )
    return (
        duplicates.selectExpr(
            *_DOCUMENT_KEYS, "start", f"start + windows + {length - 1} AS stop"
        )
        .withColumn("begins", is_span_start)
        .withColumn("span", F.count_if("begins").over(window_spec))
        .groupBy(*_DOCUMENT_KEYS, "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "run"
            )
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list("run")).alias("spans"))
    )


def _list_anchors(
    length: int, one_in: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_CHUNK):
        segments = split_into_segments(*get_binary_buffers(batch["text"]), length)
        doc_keys = {
            name: column_to_numpy(batch, name)[segments.text] for name in _DOCUMENT_KEYS
        }
        counts = 1 + segments.recurs
        columns = {
            "anchor": segments.anchor,
            **doc_keys,
            "number": segments.number,
            "uses": counts,
        }
        yield pa.record_batch(columns).filter(
            _hash_positions(batch, segments) % one_in == 0
        )


def _extract_shared_segments(
    length: int, salts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segments whose anchor is not unique, with their bytes. Salt 0 means unsalted."""
    hot_anchors, salt_counts = salts.value
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_CHUNK):
        data, offsets = get_binary_buffers(batch["text"])
        segments = split_into_segments(data, offsets, length)
        salt = np.zeros(len(segments.anchor), np.int64)
        anchor_idx = np.searchsorted(hot_anchors, segments.anchor)
        is_hot = anchor_idx < np.searchsorted(hot_anchors, segments.anchor, "right")
        salt[is_hot] = (
            1
            + _hash_positions(batch, segments)[is_hot] % salt_counts[anchor_idx[is_hot]]
        )

        is_shared = ~_is_singleton(batch["lone"], segments)
        doc_keys = {
            name: column_to_numpy(batch, name)[segments.text] for name in _DOCUMENT_KEYS
        }
        rows = {
            "anchor": segments.anchor,
            "salt": salt,
            **doc_keys,
            "start": segments.start,
        }
        rows = pa.record_batch(rows).filter(is_shared)
        starts = (offsets[segments.text] + segments.start)[is_shared]
        sizes = segments.windows[is_shared] + length - 1
        for start, end in iter_chunk_ranges(
            lengths_to_offsets(sizes), _TEXT_BYTES_PER_CHUNK
        ):
            text = _slice_bytes(data, starts[start:end], sizes[start:end])
            yield rows[start:end].append_column("text", text)


def _slice_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return to_binary_array(
        data.take(concat_ranges(starts, sizes)), lengths_to_offsets(sizes)
    )


def _hash_positions(batch: pa.RecordBatch, segments: AnchoredSegments) -> np.ndarray:
    """Return a pseudorandom hash per segment that depends only on its position in the corpus."""
    rank, variant = (
        column_to_numpy(batch, name).view(np.uint64) for name in _DOCUMENT_KEYS
    )
    hashes = mix64(
        mix64(mix64(rank) + variant)[segments.text] + segments.start.view(np.uint64)
    )
    return (hashes >> np.uint64(1)).view(np.int64)


def _is_singleton(bitsets: pa.ListArray, segments: AnchoredSegments) -> np.ndarray:
    words = bitsets.flatten()
    text_idx = get_parent_indices(
        lengths_to_offsets(bitsets.value_lengths().fill_null(0).to_numpy())
    )
    word_offsets = (
        np.searchsorted(segments.text, text_idx) + 64 * words.field("word").to_numpy()
    )
    bits = np.unpackbits(
        words.field("bits").to_numpy().view(np.uint8), bitorder="little"
    )
    word_idx, bit_idx = np.divmod(np.flatnonzero(bits), 64)
    mask = np.zeros(len(segments.text), bool)
    mask[word_offsets[word_idx] + bit_idx] = True
    return mask


def _merge_shards(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows, and runs that still need a cross-salt comparison.

    The latter carry their text in the ``unsettled`` column.
    """
    max_symbols = _SHARDS_PER_MERGE * (_SHARD_SYMBOLS - 2 * length)
    prev_anchor = None
    for batch in rebatch_by_group(batches, _MERGE_KEYS, _MOST_STRETCHES_PER_MERGE):
        symbols, offsets = bwt.append_terminators(*get_binary_buffers(batch["text"]))
        is_window = np.zeros(len(symbols), bool)
        is_window[concat_ranges(offsets[:-1], np.diff(offsets) - length)] = True

        is_first, group_offsets = np.zeros(len(symbols), bool), find_group_offsets(
            batch, _MERGE_KEYS
        )
        # A hot anchor missed by the sample is split across batches; treat each part as a salt.
        anchor, salt = (
            column_to_numpy(batch, name)[group_offsets[:-1]] for name in _MERGE_KEYS
        )
        is_split = (np.diff(group_offsets) > _MOST_STRETCHES_PER_MERGE) | (
            anchor == prev_anchor
        )
        is_salted = (salt > 0) | is_split
        prev_anchor = anchor[-1]
        # Small groups share a merge. Two salts of one anchor must not, as they are sorted separately.
        weights = np.diff(offsets[group_offsets]) + max_symbols * is_salted
        for start, end in iter_chunk_ranges(lengths_to_offsets(weights), max_symbols):
            string_offsets = offsets[group_offsets[start] : group_offsets[end] + 1]
            is_first[_first_starts(symbols, string_offsets, length)] = True

        duplicates, _ = _window_runs(batch, offsets, is_window & ~is_first)
        yield duplicates.append_column(
            "unsettled", pa.nulls(len(duplicates), pa.binary())
        )
        is_first &= is_window & np.repeat(is_salted, np.diff(offsets[group_offsets]))
        first_occurrences, starts = _window_runs(batch, offsets, is_first)
        sizes = column_to_numpy(first_occurrences, "windows") + length - 1
        yield first_occurrences.append_column(
            "unsettled", _slice_bytes(symbols, starts, sizes)
        )


def _first_starts(symbols: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the earliest start of each distinct window in the strings delimited by ``offsets``."""
    shards, suffix_starts = [], []
    for start, end in iter_chunk_ranges(offsets, _SHARD_SYMBOLS):
        shard = bwt.transform(symbols[offsets[start] : offsets[end]])
        shards.append(shard.before)
        suffix_starts.append(shard.starts + offsets[start])
    merged = bwt.merge(shards, length)
    # An anchor's segments are in corpus order, so the minimum offset is the first occurrence.
    merged_starts = np.concatenate(suffix_starts).take(merged.interleave)
    return np.minimum.reduceat(merged_starts, merged.intervals(length)[:-1])


def _window_runs(
    segments: pa.RecordBatch, offsets: np.ndarray, mask: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return runs of true values in ``mask`` as document positions and as offsets into ``mask``."""
    starts, stops = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    segment_idx = np.searchsorted(offsets, starts, "right") - 1
    runs = {
        name: column_to_numpy(segments, name)[segment_idx]
        for name in (*_DOCUMENT_KEYS, "start")
    }
    runs["start"] += starts - offsets[segment_idx]
    return pa.record_batch({**runs, "windows": stops - starts}), starts


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    deduped = []
    for text, text_spans in zip(
        texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()
    ):
        offsets = [
            0,
            *(offset for span in text_spans for offset in span.values()),
            len(text),
        ]
        deduped.append(
            b"".join(
                text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
            )
        )
    return pa.array(deduped, pa.binary())
