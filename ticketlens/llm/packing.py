"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Chunks are distributed across independent shards (the ``lane`` column), each a stream with a fixed
number of open sequences. A chunk is assigned to the open sequence with the least free space that
fits it. If none fits, the fullest sequence is closed and a new one is opened (Csirik and Johnson,
2001). Each shard is processed in rounds (the ``wave`` column) sorted by descending length, so short
chunks can fill the gaps in sequences that are still open.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from ticketlens.llm.tables import materialise, repartition_and_sort, to_valid_utf8
from ticketlens.llm.tokens import TOKEN_ID, BatchEncoder

_TEXT_BYTES_PER_CHUNK = 2**23
_SEQUENCES_PER_SHARD = 2**32


class BestFitPacker:
    """Best-fit packer with at most ``open_bins`` open bins, indexed by free space in a bitset."""

    def __init__(self, capacity: int, open_bins: int):
        self.capacity = capacity
        self.open_bins = open_bins
        self.bins = self.open = 0
        self._free_spaces = 0
        self._bins_with = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the zero-based bin id and the offset within it."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self.capacity}."
            )
        if self._free_spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self.open == self.open_bins and length < self.capacity:
                self._take_tightest(1)
            bin_id, free_space, self.bins = self.bins, self.capacity, self.bins + 1
        if free_space > length:
            self._bins_with[free_space - length].append(bin_id)
            self._free_spaces |= 1 << free_space - length
            self.open += 1
        return bin_id, self.capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self._free_spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins_with[free_space].pop()
        if not self._bins_with[free_space]:
            self._free_spaces ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, with token ids as little-endian 32-bit integers.
    ``end_id`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split: the first chunk holds the remainder and the rest
    are full. Rows are processed independently, so null ids stay null and duplicate rows produce
    duplicate chunks. Other columns are ignored, and empty input produces empty output. The
    tokenizer is broadcast, so executors do not need access to its file.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    return docs.select(
        F.col("doc_id").cast("long"), to_valid_utf8().alias("text")
    ).mapInArrow(
        partial(_tokenize_and_chunk_batches, definition, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    open_bins: int = 2048,
    lane_pieces: int = 2**14,
) -> DataFrame:
    """Pack rows into sequences by ``length``, setting ``sequence_id`` and ``offset``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. All other columns pass
    through regardless of name. Duplicate rows are packed separately, ties on length are broken by
    hash, and empty input produces empty output. The job fails if a length is null, zero or greater
    than ``capacity``.
    """
    rows = materialise(chunks.select(F.struct("*").alias("row")))
    num_rows = rows.count()
    num_shards = max(math.ceil(num_rows / lane_pieces), 1)
    num_rounds = max(math.ceil(num_rows / num_shards / (2 * open_bins)), 1)
    sharded = rows.withColumn(
        "draw", F.xxhash64(F.monotonically_increasing_id())
    ).withColumns(
        {
            "lane": F.pmod("draw", num_shards),
            "wave": F.pmod(F.xxhash64("draw"), num_rounds),
        }
    )
    ordered = repartition_and_sort(
        sharded, ["lane"], "wave", F.desc("row.length"), "draw"
    )
    packed = ordered.select("row", "lane").mapInArrow(
        partial(_pack_shards, capacity, open_bins),
        rows.selectExpr("row", "0L AS sequence_id", "0L AS offset").schema,
    )
    passthrough = [
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    ]
    unnested_cols = [packed["row"][name].alias(name) for name in passthrough]
    return packed.select(*unnested_cols, "sequence_id", "offset")


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048
) -> DataFrame:
    """Chunk and pack documents, replacing ``ids`` with ``ids_crc32`` to avoid shuffling tokens."""
    chunks = tokenize_and_chunk(docs, tokenizer_path, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into sequences: ``sequence_id, ids, doc_ids, lengths``.

    The input must still have its ``ids`` column.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_chunk_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_CHUNK):
        encoder = encoder or BatchEncoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        num_chunks = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), num_chunks)
        chunk_idx = concat_ranges(0, num_chunks)
        stop = doc_lengths[doc_idx] - (num_chunks[doc_idx] - 1 - chunk_idx) * capacity
        length = np.minimum(stop, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": stop - length,
                "length": length,
                "ids": to_binary_array(
                    ids.view(np.uint8), lengths_to_offsets(length) * TOKEN_ID.itemsize
                ),
            }
        )


def _pack_shards(
    capacity: int, open_bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard = packer = None
    for batch in batches:
        placements = np.empty((2, len(batch)), np.int64)
        lengths = batch["row"].field("length").fill_null(0).to_pylist()
        for row_idx, (shard, length) in enumerate(
            zip(batch["lane"].to_pylist(), lengths)
        ):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(capacity, open_bins)
            bin_id, offset = packer.place(length)
            placements[:, row_idx] = shard * _SEQUENCES_PER_SHARD + bin_id, offset
        yield pa.record_batch(
            {"row": batch["row"], "sequence_id": placements[0], "offset": placements[1]}
        )
