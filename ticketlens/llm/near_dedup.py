"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

1. Compute a signature for each text. Texts with identical weighted shingles become one graph node.
2. Bucket nodes that match on a band of registers. Small buckets are compared exhaustively. In large
   buckets, each block is compared internally and against one pivot, which connects a large cluster
   of near duplicates in linear time.
3. If a large bucket still contains multiple components, compare every node outside the largest
   with the whole bucket. A colliding pair is therefore skipped only if it is already connected.

Each comparison first estimates similarity from the signatures. Texts are fetched only for nodes
with a likely match, and only pairs that pass exact verification become edges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.batches import (
    to_binary_array,
    get_binary_buffers,
    find_group_offsets,
    column_to_numpy,
    iter_chunk_ranges,
    split_text_batches,
    rebatch_by_group,
)
from ticketlens.llm.buckets import (
    BUCKET_KEYS,
    TILE_KEYS,
    build_pivot_tiles,
    filter_first_collisions,
    filter_candidate_buckets,
    sort_tiles,
    iter_candidate_pairs,
    build_cross_component_tiles,
)
from ticketlens.llm.components import (
    connected_components,
    with_duplicate_cluster,
    with_component,
)
from ticketlens.llm.probminhash import Shingles
from ticketlens.llm.tables import (
    prepare_lookup,
    materialise,
    row_hash,
    replicate_documents,
    to_valid_utf8,
)

_IDENTITY_COLUMNS = ("doc_id", "text")
_TEXT_BYTES_PER_CHUNK = 2**20
# Margin in standard deviations. A pair at the threshold is missed about once in a million.
_ESTIMATE_MARGIN = 5
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class BandingConfig:
    """Similarity threshold and LSH parameters.

    With the defaults, a pair exactly at the threshold shares a band with probability 0.99994.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    block_rows: int = 128
    seed: int = 0

    def __post_init__(self):
        sizes = (self.shingle_words, self.bands, self.band_registers, self.block_rows)
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError("Need 0 < threshold <= 1 and sizes of at least 1.")

    @property
    def registers(self) -> int:
        """The number of registers in a signature."""
        return self.bands * self.band_registers

    @property
    def fewest_matches(self) -> float:
        """The minimum number of matching registers for a pair to undergo exact verification."""
        stddev = math.sqrt(self.registers * self.threshold * (1 - self.threshold))
        return self.registers * self.threshold - _ESTIMATE_MARGIN * stddev


def mark_near_duplicates(
    docs: DataFrame, banding: BandingConfig = BandingConfig()
) -> DataFrame:
    """Label each row with its near-duplicate cluster: ``doc_id, class_id, class_size, kept``.

    Two full texts are connected if the probability Jaccard index of their lower-cased word
    shingles, weighted by count, is at least the threshold. A cluster is a connected component.
    Its smallest ``doc_id`` (nulls last) becomes the ``class_id`` and is marked as kept. Texts
    shorter than a shingle are compared as a whole, so null, empty and blank texts form one cluster.
    Rows with the same id and text are all counted and get the same labels; other ties on id are
    broken by hash. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_clusters(docs, banding).drop("row_hash")


def drop_near_duplicates(
    docs: DataFrame, banding: BandingConfig = BandingConfig()
) -> DataFrame:
    """Return one row per cluster, as chosen by :func:`mark_near_duplicates`, with all columns."""
    plan = (
        _assign_duplicate_clusters(docs, banding)
        .filter("class_size > 1")
        .groupBy("doc_id", "row_hash")
        .agg(F.count("*").alias("found"), F.max("kept").cast("long").alias("copies"))
    )
    return replicate_documents(docs, plan, _IDENTITY_COLUMNS)


def _assign_duplicate_clusters(docs: DataFrame, banding: BandingConfig) -> DataFrame:
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(
        doc_id, row_hash(_IDENTITY_COLUMNS), to_valid_utf8().alias("text")
    )
    sketch_schema = "doc_id long, row_hash long, fingerprint binary, signature binary"
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_hash")
    sketches = materialise(
        texts.mapInArrow(partial(_compute_sketches, banding), sketch_schema)
    )
    nodes = materialise(
        sketches.groupBy("fingerprint", "signature")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_components(nodes, texts, banding)
    clusters = (
        with_duplicate_cluster(nodes.drop("signature"), components)
        .filter("class_size > 1")
        .selectExpr(
            "fingerprint",
            "class_first.doc_id AS class_id",
            "class_first.row_hash AS class_hash",
            "class_size",
        )
    )
    return sketches.join(prepare_lookup(clusters), "fingerprint", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "class_size IS NULL OR (doc_id <=> class_id AND row_hash = class_hash) AS kept",
        "row_hash",
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, banding: BandingConfig
) -> DataFrame:
    width = banding.band_registers
    bands = [
        F.substring("signature", 1 + band * width, width)
        for band in range(banding.bands)
    ]
    keys = nodes.select(
        F.posexplode(F.array(*map(F.xxhash64, bands))).alias(*BUCKET_KEYS), "node"
    )
    members = filter_candidate_buckets(keys)

    singletons = members.withColumn("component", F.col("node"))
    pivot_tiles = build_pivot_tiles(singletons, banding.block_rows)
    components = connected_components(
        _find_verified_edges(pivot_tiles, nodes, texts, banding)
    )
    large_buckets = with_component(
        members.filter(F.col("members") > banding.block_rows), components
    )
    cross_tiles = build_cross_component_tiles(large_buckets, banding.block_rows)
    if not cross_tiles.count():
        return components
    return connected_components(
        components.union(_find_verified_edges(cross_tiles, nodes, texts, banding))
    )


def _find_verified_edges(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, banding: BandingConfig
) -> DataFrame:
    with_signatures = tiles.select(*TILE_KEYS, "block", "node", "component").join(
        nodes.select("node", "signature").hint("merge"), "node"
    )
    candidates = materialise(
        sort_tiles(with_signatures).mapInArrow(
            partial(_filter_candidates, banding), with_signatures.schema
        )
    )
    doc_keys = nodes.join(candidates.select("node").distinct(), "node").selectExpr(
        "node", "first.doc_id AS first_id", "first.row_hash AS first_hash"
    )
    # Checkpoint so the join below can split skewed partitions when a pivot appears in many tiles.
    candidate_texts = materialise(
        texts.join(
            prepare_lookup(doc_keys),
            F.expr("row_hash = first_hash AND doc_id <=> first_id"),
        )
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return sort_tiles(
        candidates.join(candidate_texts.hint("merge"), "node")
    ).mapInArrow(partial(_verify_candidates, banding), "node long, other long")


def _compute_sketches(
    banding: BandingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_CHUNK):
        shingles = Shingles.of(batch["text"], banding.shingle_words)
        signatures = shingles.signatures(banding.registers, banding.seed)
        yield (
            batch.drop_columns("text")
            .append_column(
                "fingerprint", _matrix_to_binary_array(shingles.fingerprints())
            )
            .append_column("signature", _matrix_to_binary_array(signatures))
        )


def _filter_candidates(
    banding: BandingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep only rows that have a likely match within their tile."""
    for tiles in rebatch_by_group(batches, TILE_KEYS):
        has_match = np.zeros(len(tiles), bool)
        for left, right in _iter_likely_pairs(banding, tiles):
            has_match[left] = has_match[right] = True
        yield tiles.filter(has_match)


def _verify_candidates(
    banding: BandingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, TILE_KEYS):
        offsets = find_group_offsets(tiles, TILE_KEYS)
        for start, end in iter_chunk_ranges(
            get_binary_buffers(tiles["text"])[1][offsets], _TEXT_BYTES_PER_CHUNK
        ):
            yield _build_spanning_edges(banding, tiles[offsets[start] : offsets[end]])


def _build_spanning_edges(
    banding: BandingConfig, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Verify likely pairs that are not yet connected, and link each node to its union-find root."""
    shingles = Shingles.of(tiles["text"], banding.shingle_words)
    component_ids, row_to_set = np.unique(
        column_to_numpy(tiles, "component"), return_inverse=True
    )
    parents = list(range(len(component_ids)))
    row_to_set = row_to_set.tolist()

    def find_root(index: int) -> int:
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index

    threshold = banding.threshold - _ROUNDING_TOLERANCE
    for left, right in _iter_likely_pairs(banding, tiles):
        for left_row, right_row in zip(left.tolist(), right.tolist()):
            low, high = sorted(
                (find_root(row_to_set[left_row]), find_root(row_to_set[right_row]))
            )
            if low != high and shingles.similarity(left_row, right_row) >= threshold:
                parents[high] = low
    root_ids = component_ids[[find_root(index) for index in range(len(component_ids))]]
    return pa.record_batch({"node": component_ids, "other": root_ids}).filter(
        component_ids != root_ids
    )


def _iter_likely_pairs(
    banding: BandingConfig, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    registers = get_binary_buffers(tiles["signature"])[0].reshape(
        len(tiles), banding.registers
    )
    bands = _matrix_to_binary_array(
        registers.reshape(-1, banding.band_registers)
    ).dictionary_encode()
    band_keys = bands.indices.to_numpy().reshape(len(tiles), -1).T.copy()
    for pairs in iter_candidate_pairs(tiles, banding.registers):
        left, right = filter_first_collisions(tiles, band_keys, *pairs)
        match_counts = np.count_nonzero(registers[left] == registers[right], axis=1)
        is_likely = match_counts >= banding.fewest_matches
        yield left[is_likely], right[is_likely]


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
