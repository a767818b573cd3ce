"""Feature attribution for customer scores using Shapley values.

Shapley values are weighted sums of model scores over perturbations of a customer's features.
All customers share the same perturbations and weights, so each task looks up the scores in the
model's score grid and sums them locally. If the model has no grid, each customer is exploded
into one row per perturbation and scored with Spark ML.
"""

import json
import math
import random
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice, permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ticketlens.models.grids import ScoreGrid, to_list_array, explain_in_blocks
from ticketlens.models.trees import TreeModel
from ticketlens.operators.sampling import SEED, sample_rows
from ticketlens.runtime import repartition_by_row_count

SAMPLE_ROWS = 100
BACKGROUND_ROWS = 20
TOP_FEATURES = 10


class _Perturbation(NamedTuple):
    """A perturbation: each feature is ``shift``, plus its original value where ``keeps`` is true.

    The perturbed score is weighted by ``factors`` and added to the per-feature totals.
    """

    keeps: Sequence[bool]
    shift: Sequence[float]
    factors: Sequence[float]


_PERTURBATIONS_SCHEMA = (
    "array<struct<keeps: array<boolean>, shift: array<double>, factors: array<double>>>"
)


def select_features(customers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the customer id and model input features, filling nulls with 0."""
    return customers.select("requester_id", *features).fillna(0)


def explanation_sample(
    customers: DataFrame,
    features: Sequence[str],
    sample_size: int = SAMPLE_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible uniform sample of customers' features, filling nulls with 0."""
    return sample_rows(
        select_features(customers, features), "requester_id", sample_size, seed
    )


def shapley_values(
    model: TreeModel,
    customers: DataFrame,
    population: DataFrame,
    *,
    background_rows: int = BACKGROUND_ROWS,
    orders: int | None = None,
) -> DataFrame:
    """Compute each feature's ``contribution`` to each customer's ``score``.

    Background rows are sampled from ``population``. Their features are replaced one at a time with
    the explained customer's values, and a feature's contribution is the mean change in score that
    it causes (Štrumbelj and Kononenko, 2014). Contributions always sum to ``score`` minus
    ``base_value``. They are exact by default; set ``orders`` for a cheaper estimate that samples
    that many feature permutations per background row.
    """
    background_df = explanation_sample(
        population, model.features, background_rows, SEED + 1
    )
    background = (
        model.score(background_df, "score").select(*model.features, "score").collect()
    )
    perturbations, baselines = _shapley_design(background, len(model.features), orders)
    contribution = F.col("total") - F.get(F.lit(baselines), "place")
    if grid := model.grid(customers.sparkSession):
        totals_df = _sum_scores_on_grid(model, grid, customers, perturbations)
    else:
        totals_df = _sum_scores_on_rows(model, customers, perturbations)
    return totals_df.select(
        "requester_id",
        "feature",
        "feature_value",
        # Round off floating-point cancellation error so that unused features get exactly 0.
        F.round(contribution, 12).alias("contribution"),
        F.lit(math.fsum(baselines)).alias("base_value"),
        "score",
    )


def feature_importance(
    model: TreeModel,
    customers: DataFrame,
    top_n: int = TOP_FEATURES,
    sample_size: int = SAMPLE_ROWS,
    background_rows: int = BACKGROUND_ROWS,
) -> DataFrame:
    """Return the ``top_n`` features by mean absolute exact Shapley value over a customer sample."""
    sample_df = explanation_sample(customers, model.features, sample_size)
    rank_expr = "row_number() OVER (ORDER BY importance DESC, feature) AS position"
    return (
        shapley_values(model, sample_df, customers, background_rows=background_rows)
        .groupBy("feature")
        .agg(
            F.expr("avg(abs(contribution)) AS importance"),
            F.expr("count(*) AS sample_rows"),
        )
        .selectExpr("feature", "importance", rank_expr, "sample_rows")
        .filter(f"position <= {top_n}")
    )


def _shapley_design(
    background: list[Row], num_features: int, num_permutations: int | None
) -> tuple[list[_Perturbation], list[float]]:
    """Build the perturbations to score and each feature's baseline of weighted background scores."""
    sampler = _balanced_permutations(num_features)
    factors = defaultdict(lambda: [0.0] * num_features)
    baselines = [0.0] * num_features
    for *values, score in background:
        orders = list(
            islice(sampler, num_permutations)
            if num_permutations
            else permutations(range(num_features))
        )
        weight = 1 / (len(orders) * len(background))
        for order in orders:
            baselines[order[0]] += weight * score
            for coalition_size, feature in enumerate(order, start=1):
                keep_mask = tuple(
                    i in order[:coalition_size] for i in range(num_features)
                )
                shift = tuple(
                    0.0 if keep else value for keep, value in zip(keep_mask, values)
                )
                factors[keep_mask, shift][feature] += weight
                if coalition_size < num_features:
                    factors[keep_mask, shift][order[coalition_size]] -= weight
    return [_Perturbation(*key, weights) for key, weights in factors.items()], baselines


def _sum_scores_on_grid(
    model: TreeModel,
    grid: ScoreGrid,
    customers: DataFrame,
    perturbations: list[_Perturbation],
) -> DataFrame:
    """Compute the same totals as ``_sum_scores_on_rows`` without a row per perturbation."""
    keep_masks, shifts, factors = np.reshape(
        perturbations, (-1, 3, len(model.features))
    ).swapaxes(0, 1)
    keep_masks, factors = keep_masks.astype(np.int64), factors.T.copy()
    background_offsets = (grid.offsets(shifts) * (1 - keep_masks)).sum(axis=1)

    def sum_block_scores(points: np.ndarray) -> pa.Array:
        scores = grid.scores(grid.offsets(points) @ keep_masks.T + background_offsets)
        # Unlike a BLAS product, einsum sums in the same order for every row position in a block.
        return to_list_array(np.einsum("nc,fc->nf", scores, factors))

    @F.arrow_udf("array<double>")
    def compute_totals(feature_values: pa.Array) -> pa.Array:
        return explain_in_blocks(feature_values, len(keep_masks) + 1, sum_block_scores)

    feature_values = F.array(*(F.col(name).cast("double") for name in model.features))
    features_df = repartition_by_row_count(
        select_features(customers, model.features), "requester_id"
    )
    return (
        model.score(features_df, "score")
        .select("requester_id", "score", feature_values.alias("own"))
        .select("*", F.posexplode(compute_totals("own")).alias("place", "total"))
        .withColumn("feature", F.get(F.lit(model.features), "place"))
        .withColumn("feature_value", F.get("own", "place"))
    )


def _sum_scores_on_rows(
    model: TreeModel, customers: DataFrame, perturbations: list[_Perturbation]
) -> DataFrame:
    """Return the weighted score ``total`` and unperturbed ``score`` per customer and feature."""
    indexed_features = list(enumerate(model.features))
    num_features = len(model.features)
    identity = _Perturbation(
        [True] * num_features, [0.0] * num_features, [0.0] * num_features
    )
    design = F.from_json(
        F.lit(json.dumps([p._asdict() for p in (identity, *perturbations)])),
        _PERTURBATIONS_SCHEMA,
    )
    perturbed_df = (
        repartition_by_row_count(
            select_features(customers, model.features), "requester_id"
        )
        .select("*", F.posexplode(design).alias("number", "copy"))
        .selectExpr(
            "requester_id",
            "number",
            "copy",
            *[f"double({name}) AS value_{i}" for i, name in indexed_features],
            *[
                f"IF(copy.keeps[{i}], {name}, 0) + copy.shift[{i}] AS {name}"
                for i, name in indexed_features
            ],
        )
    )
    results_sql = ", ".join(f"""struct(
            {i} AS place, '{name}' AS feature, max(value_{i}) AS feature_value,
            sum(copy.factors[{i}] * score) AS total
        )""" for i, name in indexed_features)
    return (
        model.score(perturbed_df, "score")
        .groupBy("requester_id")
        .agg(
            F.expr(f"array({results_sql}) AS results"),
            F.expr("max(score) FILTER (WHERE number = 0) AS score"),
        )
        .selectExpr("*", "inline(results)")
    )


def _balanced_permutations(num_features: int) -> Iterator[tuple[int, ...]]:
    """Yield random permutations with their rotations and reversals.

    This puts each feature in each position equally often.
    """
    rng = random.Random(SEED)
    while True:
        order = rng.sample(range(num_features), num_features)
        for offset in range(num_features):
            rotated = (*order[offset:], *order[:offset])
            yield from (rotated, rotated[::-1])
