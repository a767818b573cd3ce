import math

import numpy as np

from tests.llm.corpus import (
    sort_rows,
    sample_rows,
    compute_component_ids,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import create_df
from ticketlens.llm import jobs
from ticketlens.llm.embedding_dedup import StableHashing, mark_similar_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_dedup(rows):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = compute_component_ids(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = adjacency.sum(axis=1).tolist()
    return sort_rows(
        (i, n, component_ids[i], i == component_ids[i])
        for i, n in zip(ids.tolist(), degrees)
    )


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to ``unit_vectors``."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(count, rng):
    vectors = rng.standard_normal((count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_job_matches_brute_force_on_sample_data(spark, medium_dir):
    rows = [tuple(row.values()) for row in sample_rows(medium_dir, "embeddings")]
    assert collect_sorted_tuples(
        jobs.similar_embeddings(spark, medium_dir), *RESULT_COLUMNS
    ) == brute_force_dedup(rows)


def test_split_buckets_count_each_edge_once(spark, no_broadcasts):
    rng = np.random.default_rng(0)
    bases = random_unit_vectors(20, rng)
    cluster = rotate_to_cosine(np.repeat(bases[:1], 90, axis=0), 0.99, rng)
    border_points = rotate_to_cosine(np.repeat(bases[:1], 40, axis=0), 0.95, rng)
    chain = [[math.cos(step / 4), math.sin(step / 4), *[0] * 30] for step in range(12)]
    above_threshold = rotate_to_cosine(bases[1:], 0.9301, rng)
    below_threshold = rotate_to_cosine(bases[1:], 0.9299, rng)
    vectors = np.vstack(
        [
            bases,
            cluster,
            border_points,
            cluster[:5],
            3 * bases[:3],
            chain,
            above_threshold,
            below_threshold,
        ]
    )
    rows = [
        (int(i), vector, 1) for i, vector in zip(rng.permutation(999), vectors.tolist())
    ]
    rows += [(1000 + i, vector, 2) for i, vector in enumerate(cluster[:4].tolist())]
    marked_df = mark_similar_vectors(create_df(spark, SCHEMA, rows), block_rows=16)
    assert collect_sorted_tuples(marked_df, *RESULT_COLUMNS) == brute_force_dedup(rows)


def test_counts_edges_in_large_cluster_without_pairwise_comparison(spark):
    rng = np.random.default_rng(2)
    cluster = rotate_to_cosine(
        np.repeat(random_unit_vectors(1, rng), 20_000, axis=0), 0.99, rng
    )
    rows = [(i, vector, 1) for i, vector in enumerate(cluster.tolist())]
    marked_df = mark_similar_vectors(create_df(spark, SCHEMA, rows))
    assert collect_sorted_tuples(
        marked_df.groupBy("n_links", "component_id").count()
    ) == [(19_999, 0, 20_000)]


def test_collision_rate_at_threshold_matches_target_recall():
    rng = np.random.default_rng(1)
    lsh = StableHashing(recall=0.95)
    vectors = random_unit_vectors(4_000, rng)
    similar_collisions = (
        lsh.keys(vectors) == lsh.keys(rotate_to_cosine(vectors, 0.93, rng))
    ).any(axis=1)
    random_collisions = (lsh.keys(vectors) == lsh.keys(vectors[::-1])).any(axis=1)
    assert 0.93 < similar_collisions.mean() < 0.97
    assert random_collisions.mean() < 0.01


def test_projections_scale_with_row_count_to_bound_bucket_size():
    assert StableHashing().fitted({0.0: 1e4}) == StableHashing()
    for num_vectors in 1e7, 1e9, 1e11:
        lsh = StableHashing().fitted({0.0: num_vectors})
        assert num_vectors * lsh.collision(0.0) < 64
        assert (1 - lsh.collision(0.93)) ** lsh.tables <= 0.001


def test_anisotropic_vectors_use_more_projections_without_losing_edges(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    fitted_configs = []
    original_fitted = StableHashing.fitted

    def spy_fitted(lsh, similarity_histogram):
        fitted_configs.append(original_fitted(lsh, similarity_histogram))
        return fitted_configs[-1]

    monkeypatch.setattr(StableHashing, "fitted", spy_fitted)
    cone_vectors = rotate_to_cosine(
        np.repeat(random_unit_vectors(1, rng), 2_000, axis=0), 0.85, rng
    )
    vectors = np.vstack([cone_vectors, rotate_to_cosine(cone_vectors[:300], 0.96, rng)])
    rows = [(i, vector, 1) for i, vector in enumerate(vectors.tolist())]
    marked_df = mark_similar_vectors(
        create_df(spark, SCHEMA, rows), StableHashing(projections=4)
    )
    assert fitted_configs[-1].projections > 4
    assert collect_sorted_tuples(marked_df, *RESULT_COLUMNS) == brute_force_dedup(rows)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    isolated_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    connected_rows = [(31, [1.0, 2.0], 1), (31, [1.0, 2.0], 1), (None, [1.0, 2.1], 1)]
    connected_rows += [(30, [1e200, 2e200], 1), (32, [1e-200, 2e-200], 1)]
    expected = [(row[0], 0, row[0], True) for row in isolated_rows]
    expected += [(row[0], 4, 30, row[0] == 30) for row in connected_rows]
    marked_df = mark_similar_vectors(
        with_conflicting_columns(
            create_df(spark, SCHEMA, isolated_rows + connected_rows)
        )
    )
    assert collect_sorted_tuples(marked_df, *RESULT_COLUMNS) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert mark_similar_vectors(create_df(spark, SCHEMA, [])).count() == 0
