"""Convert a tree ensemble to a lookup table for scoring many perturbations per customer.

All trees in a model split a feature at the same few thresholds. These define a grid with a
constant score in each cell. Each task populates the grid once from the leaves, so scoring a
perturbation takes one lookup instead of a traversal of every tree, with no approximation.
"""

import math
import sys
from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum grid size: five features with 32 bins each, at eight bytes per cell.
MOST_CELLS = 32**5
_PERTURBATIONS_PER_BLOCK = 100_000


class ScoreGrid:
    """Lookup table of model scores by grid cell. Its size depends on the model, not the data.

    ``nodes`` lists each tree's nodes by ``id``, with their ``left`` and ``right`` children (-1 for
    a leaf), ``feature``, ``threshold`` and the ``value`` that a leaf adds to the score. Features
    are standardised as ``(x - shift) * scale``. If ``logistic`` is true, the sum is the log odds.
    """

    def __init__(
        self, nodes: pd.DataFrame, shift: np.ndarray, scale: np.ndarray, logistic: bool
    ):
        self.shift = shift
        self.scale = scale
        self.logistic = logistic
        columns = ("id", "left", "right", "feature", "threshold", "value")
        ids, left, right, feature, threshold, value = (
            nodes[name].to_numpy() for name in columns
        )

        self.thresholds = []
        split_bins = np.zeros(len(nodes), np.int32)
        for feature_index in range(len(shift)):
            split_mask = (left >= 0) & (feature == feature_index)
            thresholds, ranks = np.unique(threshold[split_mask], return_inverse=True)
            self.thresholds.append(thresholds)
            split_bins[split_mask] = ranks + 1
        self.shape = [len(thresholds) + 1 for thresholds in self.thresholds]

        highs = np.tile(np.int32(self.shape), (len(nodes), 1))
        lows = np.zeros_like(highs)
        frontier = np.flatnonzero(ids == 0)
        while len(parents := frontier[left[frontier] >= 0]):
            left_children, right_children = (
                parents - ids[parents] + child_ids[parents]
                for child_ids in (left, right)
            )
            lows[left_children] = lows[right_children] = lows[parents]
            highs[left_children] = highs[right_children] = highs[parents]
            axes = feature[parents]
            highs[left_children, axes] = np.minimum(
                highs[parents, axes], split_bins[parents]
            )
            lows[right_children, axes] = np.maximum(
                lows[parents, axes], split_bins[parents]
            )
            frontier = np.concatenate([left_children, right_children])
        leaf_mask = (left < 0) & (lows < highs).all(axis=1)
        self.lows = lows[leaf_mask]
        self.highs = highs[leaf_mask]

        # Fixed-point sums are exact, so cells covered by the same leaves get identical scores.
        max_abs_sum = np.maximum.reduceat(np.abs(value), np.flatnonzero(ids == 0)).sum()
        self.unit = 2.0 ** (math.frexp(max_abs_sum)[1] - 62)
        self.units = np.rint(value[leaf_mask] / self.unit).astype(np.int64)
        self._sums: np.ndarray | None = None

    def offsets(self, points: np.ndarray) -> np.ndarray:
        """Return per-feature offsets that sum along the last axis to a point's flat cell index."""
        scaled = (points.astype(np.float32) - self.shift) * self.scale
        offsets = [
            np.searchsorted(thresholds, scaled[..., axis])
            * math.prod(self.shape[axis + 1 :])
            for axis, thresholds in enumerate(self.thresholds)
        ]
        return np.stack(offsets, axis=-1)

    def scores(self, cell_indices: np.ndarray) -> np.ndarray:
        """Look up the model score for each flat cell index."""
        if self._sums is None:
            self._sums = self._fill()
        raw_scores = self._sums[cell_indices] * self.unit
        return 1 / (1 + np.exp(-raw_scores)) if self.logistic else raw_scores

    def _fill(self) -> np.ndarray:
        """Populate the grid by prefix-summing a difference array of the leaves' bounding boxes."""
        sums = np.zeros(self.shape, np.int64)
        for is_high in product(*([False, True][:size] for size in self.shape)):
            corners = np.where(is_high, self.highs, self.lows)
            in_bounds = (corners < self.shape).all(axis=1)
            np.add.at(
                sums,
                tuple(corners[in_bounds].T),
                (-1) ** sum(is_high) * self.units[in_bounds],
            )
        for axis, size in enumerate(self.shape[:-1]):
            slices = np.moveaxis(sums, axis, 0)
            for i in range(1, size):
                slices[i] += slices[i - 1]
        return sums.cumsum(axis=-1, out=sums).ravel()


def explain_in_blocks(
    feature_values: pa.ListArray, num_perturbations: int, explain_fn: Callable
) -> pa.Array:
    """Apply ``explain_fn`` to the feature matrix in row blocks sized by ``num_perturbations``."""
    points = feature_values.flatten().to_numpy().reshape(len(feature_values), -1)
    block_size = max(1, _PERTURBATIONS_PER_BLOCK // num_perturbations)
    return pa.concat_arrays(
        [
            explain_fn(points[i : i + block_size])
            for i in range(0, len(points), block_size)
        ]
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
