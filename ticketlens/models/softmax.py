"""Multinomial logistic regression on sparse vectors, with L2 regularisation.

Spark ML's estimator divides each feature by its standard deviation even with standardisation
disabled. Terms that occur only in very long texts have near-zero variance, so it fails to converge
in a thousand passes. Without that scaling, the same objective takes about twenty-five. This module
therefore computes the gradient in Spark over cached blocks of examples and optimises with L-BFGS
(Liu and Nocedal, 1989) on the driver. Tasks return only model-sized arrays.

Larger datasets need more passes, so each pass must be cheap. A vector entry is a count times a
per-feature factor and a per-example factor. Blocks therefore store only a feature index per
occurrence, and the factors are applied once per feature and once per example.
"""

import logging
import math
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.runtime import cached

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1_000
# Stop once the relative decrease in the objective falls below this threshold.
TOLERANCE = 1e-6
_BLOCK_ROWS = 20_000
_LBFGS_HISTORY_SIZE = 20
_ARMIJO_CONSTANT = 1e-4
_RESULTS_PER_MERGE = 200


class _Block(NamedTuple):
    """A block of sparse examples, each with ``size`` consecutive indices in ``feature``."""

    target: np.ndarray
    weight: np.ndarray
    factor: np.ndarray
    size: np.ndarray
    feature: np.ndarray


def fit_softmax(
    examples: DataFrame, num_classes: int, feature_factors: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return its slopes (one row per class) and intercepts (summing to zero).

    ``examples`` has a class index ``target``, a ``weight`` and a ``features`` struct containing
    ``indices``, which may repeat, and a ``factor``. Each occurrence of index ``i`` adds
    ``factor * feature_factors[i]`` to that entry of the example's vector. The objective is the
    weighted log loss plus half the sum of the squared slopes.
    """
    num_features = len(feature_factors)
    factors = np.append(feature_factors, 1.0)
    # Blocks are cached as raw array bytes with these dtypes, which allows zero-copy reads.
    types = ("i4", "f8", "f8", "i4", np.min_scalar_type(num_features))
    flattened = examples.select(
        "target", "weight", "features.factor", "features.indices"
    )
    schema = ", ".join(f"{name} binary" for name in _Block._fields)
    with cached(flattened.mapInArrow(partial(_pack_blocks, types), schema)) as blocks:
        # Task startup costs more than processing a block, so run each pass in one wave of tasks.
        num_tasks = examples.sparkSession.sparkContext.defaultParallelism
        sum_blocks = partial(
            _tree_sum, blocks.coalesce(num_tasks), types, min(blocks.count(), num_tasks)
        )
        moments = sum_blocks(lambda block: _moments(block, num_features)).reshape(2, -1)
        sums, sum_squares = moments * [factors, factors**2]
        means = sums[:-1] / sums[-1]
        # Precondition by centring the features and taking smaller steps for frequent ones. This
        # affects convergence but does not change the optimum.
        scale = 1 / np.sqrt(1 + 0.02 * sum_squares)

        def to_coefficients(params: np.ndarray) -> np.ndarray:
            coefficients = params.reshape(num_classes, -1) * scale
            coefficients[:, -1] -= (coefficients[:, :-1] * means).sum(axis=1)
            return coefficients

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            coefficients = to_coefficients(params)
            scaled_coefficients = coefficients * factors
            totals = sum_blocks(
                lambda block: _loss_and_gradient(block, scaled_coefficients)
            )
            slopes = coefficients[:, :-1]
            gradient = totals[1:].reshape(num_classes, -1) * factors
            gradient[:, :-1] += slopes - gradient[:, -1:] * means
            return totals[0] + (slopes**2).sum() / 2, (gradient * scale).ravel()

        solution = to_coefficients(
            _minimise_lbfgs(objective, np.zeros(num_classes * (num_features + 1)))
        )
    return solution[:, :-1], solution[:, -1] - solution[:, -1].mean()


def _pack_blocks(
    types: Sequence, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _BLOCK_ROWS):
            target, weight, factor, features = batch.slice(offset, _BLOCK_ROWS).columns
            block = _Block(
                target, weight, factor, features.value_lengths(), features.flatten()
            )
            arrays = map(np.asarray, block, types)
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], list(_Block._fields)
            )


def _tree_sum(
    blocks: DataFrame,
    types: Sequence,
    count: int,
    per_block: Callable[[_Block], np.ndarray],
) -> np.ndarray:
    """Sum the flattened ``per_block`` results over ``count`` partitions by tree aggregation."""

    def process_block(*columns: pa.Buffer) -> np.ndarray:
        block = _Block(*map(np.frombuffer, columns, types))
        return per_block(block._replace(feature=block.feature.astype(np.intp)))

    sums = blocks.mapInArrow(partial(_sum_partition, process_block), "total binary")
    while count > _RESULTS_PER_MERGE:
        count = math.ceil(count / _RESULTS_PER_MERGE)
        sums = sums.repartition(count).mapInArrow(
            partial(_sum_partition, np.frombuffer), "total binary"
        )
    return sum(np.frombuffer(total) for (total,) in sums.collect())


def _sum_partition(
    per_row: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    total = sum(per_row(*(value.as_buffer() for value in row)) for row in rows)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"total": [total.tobytes()]})


def _moments(block: _Block, num_features: int) -> np.ndarray:
    """Return each feature's weighted sum and sum of squares, with the all-ones intercept last."""
    row = np.repeat(np.arange(len(block.size)), block.size)
    flat_indices, counts = np.unique(
        row * (num_features + 1) + block.feature, return_counts=True
    )
    row, feature = np.divmod(flat_indices, num_features + 1)
    values = counts * block.factor[row]
    weights = block.weight[row]
    sums = [
        np.bincount(feature, weights * values**power, num_features) for power in (1, 2)
    ]
    return np.array(
        [np.append(feature_sums, block.weight.sum()) for feature_sums in sums]
    )


def _loss_and_gradient(block: _Block, coefficients: np.ndarray) -> np.ndarray:
    """Return the block's weighted log loss followed by its flattened gradient, as one array.

    Softmax depends only on logit differences and the class gradients sum to zero, so the last
    class needs no pass over the features.
    """
    logits = np.zeros((len(coefficients), len(block.size)))
    num_features = coefficients.shape[1] - 1
    nonempty = np.flatnonzero(block.size)
    offsets = (np.cumsum(block.size) - block.size)[nonempty]
    for class_logits, coef_diff in zip(logits, coefficients[:-1] - coefficients[-1]):
        class_logits[nonempty] = (
            np.add.reduceat(coef_diff[block.feature], offsets) * block.factor[nonempty]
        )
        class_logits += coef_diff[-1]
    logits -= logits.max(axis=0)
    log_probs = logits - np.log(np.exp(logits).sum(axis=0))
    one_hot = np.arange(len(coefficients))[:, None] == block.target
    errors = (np.exp(log_probs[:-1]) - one_hot[:-1]) * block.weight
    gradient = [_weighted_sums(block, error, num_features) for error in errors]
    return np.append(
        -(log_probs * one_hot * block.weight).sum(), [*gradient, -sum(gradient)]
    )


def _weighted_sums(block: _Block, weights: np.ndarray, num_features: int) -> np.ndarray:
    occurrence_weights = np.repeat(weights * block.factor, block.size)
    return np.append(
        np.bincount(block.feature, occurrence_weights, num_features), weights.sum()
    )


def _minimise_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimise a smooth convex function using L-BFGS with backtracking line search.

    ``objective`` must return both the function's value and its gradient.
    """
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        if np.abs(gradient).max() < TOLERANCE:
            return params
        step = _descent_step(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while new_loss > loss + _ARMIJO_CONSTANT * _dot(gradient, step):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        params = params + step
        if loss - new_loss <= TOLERANCE * loss:
            return params
        history.append((step, new_gradient - gradient))
        loss, gradient = new_loss, new_gradient
    log.warning(
        "Logistic regression stopped short of its optimum after %d steps.",
        MAX_ITERATIONS,
    )
    return params


def _descent_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton step using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / math.sqrt(_dot(gradient, gradient))
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(_dot(param_delta, step) / _dot(param_delta, grad_delta))
        step -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step *= _dot(param_delta, grad_delta) / _dot(grad_delta, grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step += param_delta * (
            alpha - _dot(grad_delta, step) / _dot(param_delta, grad_delta)
        )
    return step


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Avoid BLAS: its thread pool busy-waits and competes with Spark tasks for CPU cores.
    return float((left * right).sum())
