"""Tree ensembles for binary classification and regression on per-customer features."""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    ClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.models.grids import MOST_CELLS, ScoreGrid, explain_in_blocks
from ticketlens.operators.sampling import SEED
from ticketlens.runtime import cached, get_checkpoint_dir
from ticketlens.sources.files import HadoopFileSystem, escape_glob

RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
# Merging one task's split statistics costs about as much as processing this many rows.
_ROWS_PER_MERGE = 600
# Every task sends statistics for every node, regardless of its row count. Beyond this many tasks,
# increase the partition size up to _MAX_ROWS_PER_TASK before adding more partitions.
_TASK_COUNT_THRESHOLD = 12
_MAX_ROWS_PER_TASK = 160_000
# Traversing a forest for this many rows costs about as much as precomputing its score grid.
_MAX_TRAVERSAL_ROWS = 200_000
# Round grid scores to remove floating-point error, so that 70 votes out of 100 is exactly 0.7.
_SCORE_DECIMALS = 14


@dataclass(frozen=True)
class TreeSettings:
    """Ensemble type and hyperparameters. ``min_gain`` is the minimum information gain per split."""

    model_type: str
    trees: int
    max_depth: int
    seed: int = SEED
    boosting_step: float = 0.3
    min_gain: float = 0.0

    @classmethod
    def of(cls, model_type: str, seed: int = SEED) -> Self:
        """Return the default settings for a model type."""
        defaults = {RANDOM_FOREST: (100, 10), GRADIENT_BOOSTING: (20, 3)}
        if model_type not in defaults:
            raise ValueError(
                f"Unknown model type {model_type!r}; choose among {list(defaults)}."
            )
        return cls(model_type, *defaults[model_type], seed)

    def classifier(self) -> Estimator:
        """Return an unfitted classifier. Only the random forest uses the ``weight`` column."""
        if self.model_type == RANDOM_FOREST:
            return RandomForestClassifier(weightCol="weight", **self._parameters())
        return GBTClassifier(**self._parameters())

    def regressor(self) -> Estimator:
        """Return an unfitted regressor."""
        regressor_cls = (
            RandomForestRegressor if self.model_type == RANDOM_FOREST else GBTRegressor
        )
        return regressor_cls(featureSubsetStrategy="all", **self._parameters())

    def _parameters(self) -> dict:
        params = {"labelCol": "target", "maxDepth": self.max_depth, "seed": self.seed}
        params["minInfoGain"] = self.min_gain
        if self.model_type == RANDOM_FOREST:
            # Cache node IDs to avoid sending the partial forest to every task. With one pass per
            # tree level, the lineage stays short enough to skip checkpointing.
            return params | {
                "numTrees": self.trees,
                "cacheNodeIds": True,
                "checkpointInterval": -1,
            }
        return params | {"maxIter": self.trees, "stepSize": self.boosting_step}


DEFAULT_FOREST_SETTINGS = TreeSettings.of(RANDOM_FOREST)


@dataclass(frozen=True)
class TreeModel:
    """A fitted pipeline with its feature names and ensemble type."""

    pipeline: PipelineModel
    features: list[str]
    model_type: str

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        count: int,
        features: Sequence[str],
        stages: list[Estimator],
        model_type: str,
    ) -> Self:
        """Fit ``stages`` on ``count`` customer rows with the feature columns and a ``target``.

        Bootstrap sampling depends on partitioning and row order, so both are made deterministic
        to keep training reproducible. Large partitions are also sorted by target and features:
        similar rows reach the same nodes, which keeps those nodes' statistics in the CPU cache.
        """
        is_large = count > _TASK_COUNT_THRESHOLD**2 * _ROWS_PER_MERGE
        sort_cols = (
            [F.col(c).cast("float") for c in ("target", *features)] if is_large else []
        )
        partitioned = customers.repartition(
            _num_training_partitions(count), "requester_id"
        )
        sorted_df = partitioned.sortWithinPartitions(*sort_cols, "requester_id")
        with cached(_with_feature_vector(sorted_df, features)) as train_df:
            return cls(
                Pipeline(stages=stages).fit(train_df), list(features), model_type
            )

    def score(self, df: DataFrame, output: str) -> DataFrame:
        """Add an ``output`` column with the predicted value or the probability of class 1."""
        scored = self.pipeline.transform(_with_feature_vector(df, self.features))
        is_classifier = "probability" in scored.columns
        score_col = (
            vector_to_array("probability")[1] if is_classifier else F.col("prediction")
        )
        return scored.select(*df.columns, score_col.alias(output))

    def score_table(self, df: DataFrame, output: str) -> DataFrame:
        """Like ``score``, but use a grid lookup for large batch inputs. Triggers a row count."""
        is_large = not df.isStreaming and df.count() > _MAX_TRAVERSAL_ROWS
        grid = self.grid(df.sparkSession) if is_large else None
        if grid is None:
            return self.score(df, output)

        def score_block(points: np.ndarray) -> pa.Array:
            return pa.array(
                grid.scores(grid.offsets(points).sum(axis=1)).round(_SCORE_DECIMALS)
            )

        @F.arrow_udf("double")
        def lookup_scores(feature_arrays: pa.Array) -> pa.Array:
            return explain_in_blocks(feature_arrays, 1, score_block)

        return df.select("*", lookup_scores(_feature_list(self.features)).alias(output))

    def grid(self, spark: SparkSession) -> ScoreGrid | None:
        """Build a lookup table of the model's scores, or return None if it is too large for a task.

        Also returns None if the pipeline has any preprocessing other than standard scaling.
        """
        *preprocessors, ensemble = self.pipeline.stages
        if [type(stage) for stage in preprocessors] not in ([], [StandardScalerModel]):
            return None
        shift = np.zeros(len(self.features))
        scale = np.ones(len(self.features))
        for scaler in preprocessors:
            if scaler.getWithMean():
                shift = scaler.mean.toArray()
            if scaler.getWithStd():
                scale = np.array(
                    [1 / std if std else 0.0 for std in scaler.std.toArray()]
                )

        # Saving the model is the only way to export an ensemble's nodes in bulk from Spark ML.
        folder = f"{get_checkpoint_dir(spark)}/ticketlens-trees-{uuid.uuid4().hex}"
        ensemble.write().session(spark).save(folder)
        is_classifier = isinstance(ensemble, ClassificationModel)
        is_forest = self.model_type == RANDOM_FOREST
        proba = "try_divide(get(impurityStats, 1), aggregate(impurityStats, 0D, (a, b) -> a + b))"
        raw_df = spark.read.parquet(escape_glob(f"{folder}/data")).select(
            "treeID", "nodeData.*"
        )
        nodes_df = raw_df.selectExpr(
            *("treeID", "id", "leftChild AS left", "rightChild AS right"),
            "split.featureIndex AS feature",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
            f"{proba if is_classifier and is_forest else 'prediction'} AS value",
        )
        nodes = nodes_df.toArrow().to_pandas().sort_values(["treeID", "id"])
        if is_forest:
            weights = 1 / max(1, nodes["value"][nodes["id"] == 0].count())
        else:
            # A boosted classifier's margin is half the log odds.
            weights = np.array(ensemble.treeWeights)[nodes["treeID"]] * (
                2 if is_classifier else 1
            )
        nodes["value"] = nodes["value"].fillna(0) * weights
        grid = ScoreGrid(nodes, shift, scale, logistic=is_classifier and not is_forest)
        return grid if math.prod(grid.shape) <= MOST_CELLS else None

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the pipeline, including any scaler, and its metadata to a new folder."""
        metadata = {"features": self.features, "model_type": self.model_type}
        HadoopFileSystem(spark).create(
            f"{folder}/model.json", json.dumps(metadata).encode()
        )
        self.pipeline.write().session(spark).save(f"{folder}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model from a folder written by ``save``."""
        metadata = json.loads(HadoopFileSystem(spark).read(f"{folder}/model.json"))
        pipeline = PipelineModel.read().session(spark).load(f"{folder}/pipeline")
        return cls(pipeline, metadata["features"], metadata["model_type"])


def max_concurrent_fits(spark: SparkSession, count: int) -> int:
    """Return how many fits of ``count`` rows can run concurrently, at one full partition per core.

    Each fit caches data per row and tree, so higher concurrency would only spill to disk.
    """
    return max(
        1, spark.sparkContext.defaultParallelism * _MAX_ROWS_PER_TASK // max(1, count)
    )


def _num_training_partitions(count: int) -> int:
    """Return the partition count. On small inputs, the square root balances scan and merge cost."""
    balanced = min(math.sqrt(count / _ROWS_PER_MERGE), _TASK_COUNT_THRESHOLD)
    return math.ceil(max(balanced, count / _MAX_ROWS_PER_TASK))


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(_feature_list(features)))


def _feature_list(features: Sequence[str]) -> Column:
    # Nulls become 0. Casting to float drops the low-order digits of a mean, which vary with
    # summation order and would otherwise change split thresholds between runs.
    values = ", ".join(f"double(float(coalesce({name}, 0)))" for name in features)
    return F.expr(f"array({values})")
