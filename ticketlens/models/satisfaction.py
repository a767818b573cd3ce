"""Predict customer satisfaction on a scale of 0 to 10.

The target is the ``avg_sentiment`` feature rescaled, so target leakage makes the fit nearly
perfect. Train with ``INDEPENDENT_FEATURES`` to measure the predictive power of the other features.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.feature import StandardScaler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ticketlens.errors import NotEnoughExamples
from ticketlens.models.training import mean_and_std, regression_errors
from ticketlens.models.trees import (
    DEFAULT_FOREST_SETTINGS,
    RANDOM_FOREST,
    TreeModel,
    TreeSettings,
    max_concurrent_fits,
)
from ticketlens.operators.customers import (
    GIVEN_SENTIMENT,
    SATISFACTION_FEATURES,
    with_satisfaction,
)
from ticketlens.operators.sampling import (
    FOLDS,
    SEED,
    TEST_FOLD,
    TEST_SHARE,
    Split,
    split_rows,
)
from ticketlens.runtime import checkpoint, run_concurrently
from ticketlens.schemas import DOUBLE, LONG, build_schema, create_small_dataframe
from ticketlens.sources.model_store import ModelStore, ModelSpec

NAME = "satisfaction"
INDEPENDENT_FEATURES = tuple(
    name for name in SATISFACTION_FEATURES if name != "avg_sentiment"
)
_REPORT_SCHEMA = build_schema(
    examples=LONG,
    test_rows=LONG,
    mse=DOUBLE,
    mae=DOUBLE,
    r2=DOUBLE,
    cv_r2_mean=DOUBLE,
    cv_r2_std=DOUBLE,
)


def slot(
    name: str | None = None,
    model_type: str = RANDOM_FOREST,
    inputs: str = GIVEN_SENTIMENT,
    independent_features: bool = False,
) -> ModelSpec:
    """Return the spec that identifies a satisfaction model in the model store."""
    method = (
        f"{model_type}_on_independent_features" if independent_features else model_type
    )
    return ModelSpec(NAME, method, "mean_sentiment_score", inputs, name)


def is_example() -> Column:
    """Return a predicate for customers usable in training: the target is non-null."""
    return F.expr("mean_score IS NOT NULL")


def split_customers(
    customers: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> Split:
    """Add the ``satisfaction`` target and split the labelled profiles into train and test sets."""
    trainable_df = checkpoint(with_satisfaction(customers.filter(is_example())))
    split = split_rows(trainable_df, "requester_id", test_share=test_share, seed=seed)
    train_count = sum(split.training_counts().values())
    if train_count < FOLDS:
        raise NotEnoughExamples(
            f"Satisfaction needs training rows for {FOLDS} folds; there are {train_count}."
        )
    return split


def train(
    split: Split,
    settings: TreeSettings = DEFAULT_FOREST_SETTINGS,
    features: Sequence[str] = SATISFACTION_FEATURES,
    without: int = TEST_FOLD,
) -> TreeModel:
    """Fit a scaler and regressor on the training set, optionally holding out fold ``without``."""
    train_df = split.training(without).selectExpr(
        "requester_id", *features, "double(float(satisfaction)) AS target"
    )
    stages = [
        StandardScaler(withMean=True, inputCol="features", outputCol="standardised"),
        settings.regressor().setFeaturesCol("standardised"),
    ]
    train_count = sum(split.training_counts(without).values())
    return TreeModel.fit(train_df, train_count, features, stages, settings.model_type)


def predict(model: TreeModel, customers: DataFrame) -> DataFrame:
    """Add the predicted ``satisfaction_score``."""
    return model.score_table(customers, "satisfaction_score")


def train_and_evaluate(
    split: Split,
    settings: TreeSettings = DEFAULT_FOREST_SETTINGS,
    features: Sequence[str] = SATISFACTION_FEATURES,
) -> tuple[TreeModel, DataFrame]:
    """Return the trained model and a one-row report of test metrics and cross-validated R²."""

    def evaluate_fold(fold: int) -> tuple[TreeModel, Row]:
        model = train(split, settings, features, without=fold)
        scored_df = predict(model, split.held_out(fold))
        return model, regression_errors(scored_df, "satisfaction", "satisfaction_score")

    spark = split.rows.sparkSession
    parallelism = max_concurrent_fits(spark, sum(split.training_counts().values()))
    fold_jobs = [partial(evaluate_fold, fold) for fold in range(FOLDS + 1)]
    fold_results = run_concurrently(spark, *fold_jobs, at_once=parallelism)
    model, test_metrics = fold_results.pop(TEST_FOLD)
    r2_stats = mean_and_std(metrics.r2 for _, metrics in fold_results)
    (fold_sizes,) = split.sizes.values()
    return model, create_small_dataframe(
        spark,
        [(sum(fold_sizes), fold_sizes[TEST_FOLD], *test_metrics, *r2_stats)],
        _REPORT_SCHEMA,
    )


def load_or_train(
    store: ModelStore, customers: DataFrame, place: ModelSpec = slot()
) -> TreeModel:
    """Load the saved model, or train a random forest on the customer profiles and save it."""
    return store.load_or_train(
        place, TreeModel, lambda: train(split_customers(customers))
    )
