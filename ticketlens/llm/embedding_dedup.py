"""Find near-duplicate embeddings with Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, cosine similarity ``t`` corresponds to a distance of ``sqrt(2 - 2t)``. Each hash
table projects the normalised vectors onto random Gaussian directions and quantises the results.
Vectors that match on all of a table's values share a bucket and are verified by exact cosine
similarity. Tasks return neighbour counts and spanning edges rather than all pairs.

Large groups of duplicates are processed in linear time. Identical vectors are hashed and compared
once. In a dense cluster, all vectors within half the threshold angle of the centroid are similar
to each other, so they are counted and compared only with the other vectors in their buckets.

A sample of about 2,048 vectors is used to locate dense clusters and tune the number of projections
needed to separate unrelated vectors. The sample affects cost, but not the threshold or recall.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.batches import column_to_numpy, rebatch_by_group
from ticketlens.llm.buckets import (
    TILE_KEYS,
    filter_first_collisions,
    filter_candidate_buckets,
    sort_tiles,
    iter_candidate_pairs,
    build_cross_component_tiles,
)
from ticketlens.llm.components import connected_components, with_duplicate_cluster
from ticketlens.llm.tables import prepare_lookup, materialise

# Bucket width, as a multiple of the Euclidean distance at the similarity threshold.
_QUANTIZATION_STEP = 4.0
_ROWS_PER_MATMUL = 512
_SAMPLE_ROWS, _FEWEST_SAMPLED = 2048, 4
# Approximate per-vector cost of one additional hash table, measured in comparisons.
_COMPARISONS_PER_TABLE = 64
_COSINE_BINS = 200
_ROUNDING_TOLERANCE = 1e-12
_FINGERPRINT_COLUMNS = ["fingerprint_a", "fingerprint_b"]


@dataclass(frozen=True)
class StableHashing:
    """p-stable LSH, sized to find a pair exactly at ``threshold`` with probability ``recall``.

    More similar pairs are missed far less often. ``projections`` is the minimum number per table.
    Extra projections reduce false positives but require more tables, and are added when that
    lowers the total cost.
    """

    threshold: float = 0.93
    recall: float = 0.999
    projections: int = 12
    seed: int = 0

    def __post_init__(self):
        if not (
            -1 < self.threshold < 1 and 0 < self.recall < 1 and self.projections > 0
        ):
            raise ValueError(
                "Need -1 < threshold < 1, 0 < recall < 1 and projections > 0."
            )

    @property
    def tables(self) -> int:
        """The number of hash tables."""
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-self.collision(self.threshold))
        )

    def collision(self, cosine: float) -> float:
        """Return the per-table collision probability for a cosine similarity below 1."""
        step = _QUANTIZATION_STEP * math.sqrt((1 - self.threshold) / (1 - cosine))
        boundary_term = math.sqrt(2 / math.pi) / step * (1 - math.exp(-(step**2) / 2))
        return (math.erf(step / math.sqrt(2)) - boundary_term) ** self.projections

    def fitted(self, background_counts: Mapping[float, float]) -> "StableHashing":
        """Return the lowest-cost configuration with the same recall.

        ``background_counts`` maps cosine similarity to the expected non-matches per vector.
        """

        def estimate_cost(hashing: StableHashing) -> float:
            collisions = sum(
                count * hashing.collision(cosine)
                for cosine, count in background_counts.items()
            )
            return hashing.tables * (_COMPARISONS_PER_TABLE + collisions)

        candidate = replace(self, projections=self.projections + 1)
        return (
            candidate.fitted(background_counts)
            if estimate_cost(candidate) < estimate_cost(self)
            else self
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the bucket key of each unit vector in each table."""
        rng = np.random.default_rng(self.seed)
        num_projections = self.tables * self.projections
        step = _QUANTIZATION_STEP * math.sqrt(2 - 2 * self.threshold)
        directions = (
            rng.standard_normal((unit_vectors.shape[1], num_projections)) / step
        )
        offsets = rng.random(num_projections)
        multipliers = rng.integers(2**63, size=self.projections)
        keys = np.empty((len(unit_vectors), self.tables), np.int64)
        for start in range(0, len(unit_vectors), _ROWS_PER_MATMUL):
            rows = slice(start, start + _ROWS_PER_MATMUL)
            quantised = np.floor(unit_vectors[rows] @ directions + offsets).astype(
                np.int64
            )
            keys[rows] = (
                quantised.reshape(-1, self.tables, self.projections) @ multipliers
            )
        return keys


class _DenseCluster(NamedTuple):
    """The label hash and centroid of a large group of similar vectors with the same label."""

    scope: int
    centre: np.ndarray


def mark_similar_vectors(
    embeddings_df: DataFrame,
    hashing: StableHashing = StableHashing(),
    block_rows: int = 256,
) -> DataFrame:
    """Mark near-duplicate embeddings and assign them to connected components.

    Returns one row per input row: ``vec_id, n_links, component_id, kept, component_size``.

    Two rows match if they have the same non-null label, the same vector dimension, and a
    double-precision cosine similarity at or above the threshold. Vectors that are null, empty, all
    zero or contain a null or non-finite value never match. ``n_links`` counts the other rows that
    match directly, including duplicate rows. ``component_id`` is the smallest id in the component,
    and ``kept`` marks the rows with that id; a null id is chosen only if there is no other.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprint_cols = [
        F.when(
            _is_valid_embedding(), F.xxhash64(F.lit(name), "label", "embedding")
        ).alias(name)
        for name in _FINGERPRINT_COLUMNS
    ]
    fingerprinted_df = embeddings_df.select(
        "vec_id", "label", "embedding", *fingerprint_cols
    )
    vectors_df = materialise(
        fingerprinted_df.dropna(subset=_FINGERPRINT_COLUMNS)
        .groupBy(*_FINGERPRINT_COLUMNS, F.xxhash64("label").alias("scope"), "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges_df = materialise(
        _find_similarity_edges(
            vectors_df.drop(*_FINGERPRINT_COLUMNS, "first"), hashing, block_rows
        )
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    nodes_df = vectors_df.drop("embedding").join(degrees_df, "node", "left")
    clusters_df = with_duplicate_cluster(
        nodes_df, connected_components(edges_df)
    ).selectExpr(
        *_FINGERPRINT_COLUMNS,
        "copies - 1 + coalesce(neighbours, 0) AS links",
        "class_first",
        "class_size",
    )
    return fingerprinted_df.join(
        prepare_lookup(clusters_df), _FINGERPRINT_COLUMNS, "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(class_first, vec_id) AS component_id",
        "vec_id <=> coalesce(class_first, vec_id) AS kept",
        "coalesce(class_size, 1) AS component_size",
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _find_similarity_edges(
    vectors_df: DataFrame, hashing: StableHashing, block_rows: int
) -> DataFrame:
    """Return spanning edges ``(node, other)``, each with a partial ``neighbours`` count."""
    sample_modulus = max(math.ceil(vectors_df.count() / _SAMPLE_ROWS), 1)
    sample_df = vectors_df.filter(
        F.xxhash64("scope", "embedding") % sample_modulus == 0
    )
    sample = sample_df.limit(2 * _SAMPLE_ROWS).toArrow().combine_chunks().to_batches()
    dense_clusters = _find_dense_clusters(
        sample, hashing.threshold, max(block_rows / sample_modulus, _FEWEST_SAMPLED)
    )
    hashing = hashing.fitted(
        _estimate_background_similarity(sample, hashing.threshold, sample_modulus)
    )
    hashed_df = materialise(
        vectors_df.mapInArrow(
            partial(_hash_vectors, hashing, dense_clusters),
            "node long, scope long, copies long, component long, keys array<long>",
        )
    )
    buckets_df = hashed_df.selectExpr(
        "*", "posexplode(keys) AS (table, key)"
    ).selectExpr("table", "xxhash64(scope, key) AS bucket", "node", "component")
    tiles_df = (
        build_cross_component_tiles(filter_candidate_buckets(buckets_df), block_rows)
        .selectExpr(
            *TILE_KEYS, "block", "node", "coalesce(component, node) AS component"
        )
        .join(vectors_df.hint("merge"), "node")
    )
    verified_edges_df = sort_tiles(tiles_df).mapInArrow(
        partial(_compare_tiles, hashing), "node long, other long, neighbours long"
    )

    clustered_df = hashed_df.filter("component IS NOT NULL")
    cluster_stats_df = clustered_df.groupBy("component").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    cluster_edges_df = clustered_df.join(prepare_lookup(cluster_stats_df), "component")
    return verified_edges_df.union(
        cluster_edges_df.selectExpr("node", "other", "total - copies AS neighbours")
    )


def _estimate_background_similarity(
    sample: list[pa.RecordBatch], threshold: float, sample_modulus: int
) -> dict[float, float]:
    """Estimate the per-vector histogram of same-label cosine similarities below the threshold."""
    bin_edges = np.linspace(-1, threshold, _COSINE_BINS + 1)
    pair_counts = np.zeros(_COSINE_BINS)
    for batch, unit_vectors in _iter_unit_vectors(sample):
        label_hashes = column_to_numpy(batch, "scope")
        for label_vectors in (
            unit_vectors[label_hashes == label] for label in np.unique(label_hashes)
        ):
            pair_counts += np.histogram(label_vectors @ label_vectors.T, bin_edges)[0]
    counts_per_vector = pair_counts * sample_modulus / max(sum(map(len, sample)), 1)
    return dict(zip((bin_edges[:-1] + bin_edges[1:]) / 2, counts_per_vector))


def _find_dense_clusters(
    sample: list[pa.RecordBatch], threshold: float, size_cutoff: float
) -> list[_DenseCluster]:
    """Greedily find clusters of more than ``size_cutoff`` similar vectors, largest first."""
    clusters = []
    for batch, unit_vectors in _iter_unit_vectors(sample):
        label_hashes = column_to_numpy(batch, "scope")
        adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
            label_hashes == label_hashes[:, None]
        )
        sizes = adjacency.sum(axis=1)
        while sizes.max() > size_cutoff:
            member_mask = adjacency[sizes.argmax()].copy()
            centroid = unit_vectors[member_mask].mean(axis=0)
            clusters.append(
                _DenseCluster(
                    label_hashes[member_mask][0], centroid / np.linalg.norm(centroid)
                )
            )
            sizes -= adjacency[:, member_mask].sum(axis=1)
            adjacency[:, member_mask] = False
    return clusters


def _hash_vectors(
    hashing: StableHashing,
    crowds: list[_DenseCluster],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's bucket keys and first matching dense cluster (a negative ``component``)."""
    half_angle_cosine = math.sqrt((1 + hashing.threshold) / 2) + _ROUNDING_TOLERANCE
    for batch, unit_vectors in _iter_unit_vectors(batches):
        label_hashes = column_to_numpy(batch, "scope")
        component_ids = np.zeros(len(batch), np.int64)
        for cluster_id, cluster in enumerate(crowds, start=1):
            if len(cluster.centre) == unit_vectors.shape[1]:
                in_cluster = (label_hashes == cluster.scope) & (
                    unit_vectors @ cluster.centre >= half_angle_cosine
                )
                component_ids[in_cluster & (component_ids == 0)] = -cluster_id
        keys = hashing.keys(unit_vectors)
        key_lists = pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )
        yield (
            batch.select(["node", "scope", "copies"])
            .append_column(
                "component", pa.array(component_ids, mask=component_ids == 0)
            )
            .append_column("keys", key_lists)
        )


def _compare_tiles(
    hashing: StableHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles, unit_vectors in _iter_unit_vectors(rebatch_by_group(batches, TILE_KEYS)):
        node_ids = column_to_numpy(tiles, "node")
        copy_counts = column_to_numpy(tiles, "copies")
        roots = np.arange(len(tiles))
        neighbour_counts = np.zeros(len(tiles), np.int64)
        for left, right in _find_new_edges(hashing, tiles, unit_vectors):
            np.add.at(neighbour_counts, left, copy_counts[right])
            np.add.at(neighbour_counts, right, copy_counts[left])
            _union_sets(roots, left, right)
        edges = {
            "node": node_ids,
            "other": node_ids[roots],
            "neighbours": neighbour_counts,
        }
        yield pa.record_batch(edges).filter(neighbour_counts > 0)


def _find_new_edges(
    hashing: StableHashing, tiles: pa.RecordBatch, unit_vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edges not found by an earlier table. Only matched vectors are rehashed to check."""
    label_hashes = column_to_numpy(tiles, "scope")
    is_hashed = np.zeros(len(tiles), bool)
    keys = np.empty((hashing.tables, len(tiles)), np.int64)
    for left, right in iter_candidate_pairs(tiles, unit_vectors[0].nbytes):
        cosines = np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
        is_match = (cosines >= hashing.threshold) & (
            label_hashes[left] == label_hashes[right]
        )
        left, right = left[is_match], right[is_match]
        unhashed = np.union1d(left[~is_hashed[left]], right[~is_hashed[right]])
        if len(unhashed):
            keys[:, unhashed], is_hashed[unhashed] = (
                hashing.keys(unit_vectors[unhashed]).T,
                True,
            )
        yield filter_first_collisions(tiles, keys, left, right)


def _iter_unit_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches by vector dimension and yield the rows with their L2-normalised matrix."""
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            vectors = (
                rows["embedding"]
                .flatten()
                .to_numpy()
                .astype(np.float64)
                .reshape(-1, dim)
            )
            # Rescale first to avoid overflow or underflow when squaring extreme values.
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths to the lowest row index in each set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
