"""Tests for softmax regression over compact blocks of sparse feature indices."""

from contextlib import contextmanager

import numpy as np
import pytest

from tests.support import create_df
from ticketlens.models import softmax
from ticketlens.runtime import cached

SCHEMA = "target int, weight double, factor double, indices array<int>"


def create_examples_df(spark, rows):
    flat_df = create_df(spark, SCHEMA, rows).repartition(2)
    return flat_df.selectExpr("target", "weight", "struct(indices, factor) AS features")


@pytest.mark.parametrize(("classes", "width"), [(2, 5), (3, 300)])
def test_fit_is_optimal_for_equivalent_dense_vectors(spark, classes, width):
    rng = np.random.default_rng(5)
    bags = [rng.integers(0, width, size) for size in [0, *rng.integers(0, 9, 58), 0]]
    targets = rng.integers(0, classes, 60)
    feature_scales = rng.uniform(1, 2, width)
    weights, row_scales = rng.uniform(0.2, 1, (2, 60))
    rows = zip(
        targets.tolist(),
        weights.tolist(),
        row_scales.tolist(),
        [b.tolist() for b in bags],
    )
    coefs, intercepts = softmax.fit_softmax(
        create_examples_df(spark, rows), classes, feature_scales
    )

    counts = np.array([np.bincount(bag, minlength=width) for bag in bags])
    vectors = counts * feature_scales * row_scales[:, None]
    exp_logits = np.exp(vectors @ coefs.T + intercepts)
    residuals = (
        exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(classes)[targets]
    ) * weights[:, None]
    assert np.abs(coefs).max() > 0.1
    assert np.abs(residuals.T @ vectors + coefs).max() < 0.02
    assert np.abs(residuals.sum(axis=0)).max() < 0.02


def test_cached_blocks_use_two_bytes_per_feature_occurrence(spark, monkeypatch):
    byte_sizes = []

    @contextmanager
    def cache_and_record_sizes(blocks):
        with cached(blocks):
            byte_sizes.extend(
                len(array) for block in blocks.collect() for array in block
            )
            yield blocks

    monkeypatch.setattr(softmax, "cached", cache_and_record_sizes)
    rows = [(key % 2, 1.0, 0.1, list(range(key, 5_000, 50))) for key in range(10)]
    softmax.fit_softmax(create_examples_df(spark, rows), 2, [1.0] * 5_000)
    assert sum(byte_sizes) == sum(24 + 2 * len(indices) for *_, indices in rows)
