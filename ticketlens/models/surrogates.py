"""Explain customer scores with local linear surrogate models (Ribeiro et al., 2016).

Each customer gets a fixed number of samples with one or two features perturbed. The task processing
the customer looks up their scores in the model's grid and solves a small weighted regression. If
the model has no grid, the samples are exploded into rows, scored and regrouped in the same task.
"""

import json
import math
import sys
from collections.abc import Mapping, Sequence
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ticketlens.models.attribution import TOP_FEATURES, select_features
from ticketlens.models.grids import ScoreGrid, to_list_array, explain_in_blocks
from ticketlens.models.trees import TreeModel
from ticketlens.operators.customers import FEATURE_CEILINGS
from ticketlens.runtime import repartition_by_row_count

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Offsets for single-feature and pairwise perturbations, in units of each feature's step.
_SINGLE_MOVES = (-1.0, -0.5, 0.5, 1.0)
_PAIRED_MOVES = (-0.5, 0.5)
_KERNEL_WIDTH = 0.75
# The unperturbed sample's fraction of the total weight. Keeps the fit close to the prediction
# being explained.
_BASELINE_WEIGHT = 0.9
_MIN_VARIANCE = 1e-12
_DESIGN_SCHEMA = "array<struct<aims: array<double>, weight: double>>"
_FIT_SCHEMA = "weights array<double>, local_prediction double, local_r2 double"


class _FeatureScale(NamedTuple):
    """A feature's observed range, whether it is an integer, and its mean absolute deviation."""

    low: float
    high: float
    whole: bool
    step: float


def fit_local_surrogates(
    model: TreeModel, customers: DataFrame, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Fit a linear surrogate per customer and return its ``top_n`` features by absolute weight.

    See ``build_neighbourhoods`` for the samples used. ``weight`` is the change in score when the
    feature increases by ``feature_step``, its mean absolute deviation over all customers.
    ``local_prediction`` is the surrogate's prediction for the customer, and ``local_r2`` is the
    fraction of local variance explained, or null if the scores do not vary.
    """
    df = select_features(customers, model.features)
    feature_names = model.features
    scales = _compute_feature_scales(df, feature_names)
    grid = model.grid(df.sparkSession) if isinstance(model, TreeModel) else None
    fits = (
        _fit_on_grid(model, grid, df, scales)
        if grid
        else _fit_on_rows(model, df, scales)
    )
    entries = [
        F.struct(
            (-F.abs(F.col("fit.weights")[idx])).alias("rank"),
            F.lit(name).alias("feature"),
            F.col("own")[idx].alias("feature_value"),
            F.lit(scale.step).alias("feature_step"),
            F.col("fit.weights")[idx].alias("weight"),
        )
        for idx, (name, scale) in enumerate(scales.items())
    ]
    ranked = fits.select(
        "*", F.posexplode(F.sort_array(F.array(*entries))).alias("place", "entry")
    )
    return ranked.selectExpr(
        "requester_id",
        "place + 1 AS position",
        "entry.feature",
        "entry.feature_value",
        "entry.feature_step",
        "entry.weight",
        "prediction",
        "fit.local_prediction",
        "fit.local_r2",
    ).filter(f"position <= {top_n}")


def build_neighbourhoods(customers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the perturbed samples used to fit each customer's surrogate, with their ``weight``.

    Sample ``number`` 0 is the original customer. Values are kept valid: they stay within the
    observed range, counts remain integers, and reopened tickets never exceed total tickets.
    """
    df = select_features(customers, features)
    return _generate_perturbations(df, _compute_feature_scales(df, features))


def _fit_on_rows(
    model: TreeModel, df: DataFrame, scales: Mapping[str, _FeatureScale]
) -> DataFrame:
    """Return each customer's original features (``own``), ``prediction`` and surrogate ``fit``."""
    scored = model.score(_generate_perturbations(df, scales), "score")
    point = F.concat(F.array(F.expr("double(number)"), "weight", "score"), "moves")
    grouped = scored.groupBy("requester_id").agg(
        F.first("own").alias("own"), F.sort_array(F.collect_list(point)).alias("points")
    )
    fit_udf = F.arrow_udf(_fit, _FIT_SCHEMA)
    return grouped.withColumns(
        {"prediction": F.expr("points[0][2]"), "fit": fit_udf("points")}
    )


def _fit_on_grid(
    model: TreeModel,
    grid: ScoreGrid,
    df: DataFrame,
    scales: Mapping[str, _FeatureScale],
) -> DataFrame:
    """Compute the same fits as ``_fit_on_rows`` without exploding the samples into rows."""
    feature_names = list(scales)
    design = _build_design(len(scales))
    low, high, is_integer, step = map(np.array, zip(*scales.values()))
    weights = np.array([sample["weight"] for sample in design])[None, :, None]
    raw_deltas = np.array([sample["aims"] for sample in design]) * step
    deltas = np.where(
        is_integer,
        np.sign(raw_deltas) * np.maximum(np.floor(abs(raw_deltas) + 0.5), 1),
        raw_deltas,
    )
    ceiling_indices = [
        (feature_names.index(name), feature_names.index(ceiling))
        for name, ceiling in FEATURE_CEILINGS.items()
        if {name, ceiling} <= scales.keys()
    ]

    def fit_block(points: np.ndarray) -> pa.Array:
        samples = (points[:, None] + deltas).clip(low, high)
        for idx, ceiling_idx in ceiling_indices:
            samples[..., idx] = np.minimum(samples[..., idx], samples[..., ceiling_idx])
        scores = grid.scores(grid.offsets(samples).sum(axis=2, keepdims=True))
        return _solve_least_squares(
            weights, scores, (samples - points[:, None]) / np.where(step, step, 1.0)
        )

    @F.arrow_udf(_FIT_SCHEMA)
    def fit_udf(batch: pa.Array) -> pa.Array:
        return explain_in_blocks(batch, len(deltas), fit_block)

    original_features = F.array(*(F.col(name).cast("double") for name in feature_names))
    scored = model.score(repartition_by_row_count(df, "requester_id"), "prediction")
    assembled = scored.select(
        "requester_id", "prediction", original_features.alias("own")
    )
    return assembled.withColumn("fit", fit_udf("own"))


def _generate_perturbations(
    df: DataFrame, scales: Mapping[str, _FeatureScale]
) -> DataFrame:
    design = F.from_json(F.lit(json.dumps(_build_design(len(scales)))), _DESIGN_SCHEMA)
    perturbed_cols = {}
    for idx, (name, scale) in enumerate(scales.items()):
        delta = F.col("copy.aims")[idx] * scale.step
        if scale.whole:
            delta = F.signum(delta) * F.greatest(F.round(F.abs(delta)), F.lit(1))
        lower_bounded = F.greatest(F.col(name) + delta, F.lit(scale.low))
        perturbed_cols[name] = F.least(lower_bounded, F.lit(scale.high))
    for name, ceiling in FEATURE_CEILINGS.items():
        if {name, ceiling} <= perturbed_cols.keys():
            perturbed_cols[name] = F.least(
                perturbed_cols[name], perturbed_cols[ceiling]
            )

    def compute_offset(idx: int, name: str) -> Column:
        return (F.col(name) - F.col("own")[idx]) / (scales[name].step or 1.0)

    original_features = F.array(*(F.col(name).cast("double") for name in scales)).alias(
        "own"
    )
    return (
        repartition_by_row_count(df, "requester_id")
        .select("*", original_features, F.posexplode(design).alias("number", "copy"))
        .withColumns(perturbed_cols)
        .select("requester_id", "own", "number", "copy.weight", *scales)
        .withColumn(
            "moves", F.array(*(compute_offset(*entry) for entry in enumerate(scales)))
        )
    )


def _build_design(num_features: int) -> list[dict]:
    """Build each sample's target feature offsets, in steps, and its Gaussian kernel weight."""
    perturbations = [
        {idx: offset} for idx in range(num_features) for offset in _SINGLE_MOVES
    ]
    for pair in combinations(range(num_features), 2):
        perturbations += [
            dict(zip(pair, offsets)) for offsets in product(_PAIRED_MOVES, repeat=2)
        ]
    offset_vectors = [
        [offsets.get(idx, 0.0) for idx in range(num_features)]
        for offsets in perturbations
    ]
    kernel_weights = [
        math.exp(-((math.hypot(*vec) / _KERNEL_WIDTH) ** 2) / 2)
        for vec in offset_vectors
    ]
    scale = (1 - _BASELINE_WEIGHT) / sum(kernel_weights)
    samples = [
        {"aims": vec, "weight": weight * scale}
        for vec, weight in zip(offset_vectors, kernel_weights)
    ]
    return [{"aims": [0.0] * num_features, "weight": _BASELINE_WEIGHT}, *samples]


def _compute_feature_scales(
    df: DataFrame, features: Sequence[str]
) -> dict[str, _FeatureScale]:
    feature_stats = df.agg(
        *(F.array(F.min(n), F.max(n), F.avg(n)) for n in features)
    ).first()
    feature_stats = [[value or 0.0 for value in stats] for stats in feature_stats]
    # Mean absolute deviation is less sensitive than standard deviation to outliers, such as one
    # customer with most of the tickets.
    deviations = [
        F.avg(F.abs(F.col(name) - mean))
        for name, (_, _, mean) in zip(features, feature_stats)
    ]
    steps = df.agg(*(deviation.cast("float") for deviation in deviations)).first()
    return {
        name: _FeatureScale(
            low, high, isinstance(df.schema[name].dataType, IntegralType), step or 0.0
        )
        for name, (low, high, _), step in zip(features, feature_stats, steps)
    }


def _fit(points: pa.Array) -> pa.Array:
    """Fit weighted least squares to each customer's list of ``[number, weight, score, *moves]``."""
    samples = (
        points.flatten().flatten().to_numpy().reshape(len(points), len(points[0]), -1)
    )
    return _solve_least_squares(samples[..., 1:2], samples[..., 2:3], samples[..., 3:])


def _solve_least_squares(
    weights: np.ndarray, scores: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Solve weighted least squares for arrays whose leading axes are (customer, sample)."""
    x = np.concatenate([offsets, np.ones_like(scores)], axis=2)
    weighted_xt = (x * weights).transpose(0, 2, 1)
    solution = np.linalg.pinv(weighted_xt @ x, 1e-12, hermitian=True) @ (
        weighted_xt @ scores
    )

    def sum_squared_errors(predictions: np.ndarray) -> np.ndarray:
        return (weights * (scores - predictions) ** 2).sum(axis=(1, 2))

    variance = sum_squared_errors((weights * scores).sum(axis=1, keepdims=True))
    r2 = 1 - sum_squared_errors(x @ solution) / np.maximum(variance, _MIN_VARIANCE)
    columns = {
        "weights": to_list_array(solution[:, :-1, 0].round(12)),
        "local_prediction": pa.array(solution[:, -1, 0]),
        "local_r2": pa.array(r2.clip(0, 1), mask=variance <= _MIN_VARIANCE),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
