"""Train, evaluate and apply the customer churn model."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.errors import NotEnoughExamples
from ticketlens.models.training import (
    area_under_roc,
    balanced_weight,
    classification_report,
    mean_and_std,
)
from ticketlens.models.trees import (
    DEFAULT_FOREST_SETTINGS,
    RANDOM_FOREST,
    TreeModel,
    TreeSettings,
    max_concurrent_fits,
)
from ticketlens.operators.customers import CHURN_DAYS, CHURN_FEATURES, GIVEN_SENTIMENT
from ticketlens.operators.sampling import (
    FOLDS,
    SEED,
    TEST_FOLD,
    TEST_SHARE,
    Split,
    split_rows,
)
from ticketlens.runtime import checkpoint, run_concurrently
from ticketlens.schemas import DOUBLE, INT, LONG, build_schema, create_small_dataframe
from ticketlens.sources.model_store import ModelStore, ModelSpec

NAME = "churn"
HIGH_RISK_THRESHOLD = 0.7
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_FOLD_REPORT_SCHEMA = build_schema(
    fold=INT,
    fold_rows=LONG,
    fold_churned=LONG,
    auc=DOUBLE,
    auc_mean=DOUBLE,
    auc_std=DOUBLE,
)


def slot(
    name: str | None = None,
    model_type: str = RANDOM_FOREST,
    inputs: str = GIVEN_SENTIMENT,
    churn_days: int = CHURN_DAYS,
) -> ModelSpec:
    """Return the spec that identifies a churn model in the model store."""
    return ModelSpec(NAME, model_type, f"quiet_for_{churn_days}_days", inputs, name)


def is_trainable() -> Column:
    """Return a predicate for customers usable in training: all churn features are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in CHURN_FEATURES))


def split_customers(
    customers: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> Split:
    """Split complete profiles into train and test sets, stratified by their ``churn`` label."""
    trainable_df = customers.filter(is_trainable())
    split = split_rows(
        trainable_df, "requester_id", "churn", test_share=test_share, seed=seed
    )
    num_retained = split.totals.get(0, 0)
    num_churned = split.totals.get(1, 0)
    if min(num_retained, num_churned) < 2:
        raise NotEnoughExamples(
            f"Churn needs two customers of each class; {num_churned} churned and {num_retained} did not."
        )
    return split


def train(
    split: Split,
    settings: TreeSettings = DEFAULT_FOREST_SETTINGS,
    without: int = TEST_FOLD,
) -> TreeModel:
    """Fit a classifier on the training set, optionally holding out the fold ``without``."""
    class_counts = split.training_counts(without)
    train_df = split.training(without).select(
        "requester_id",
        *CHURN_FEATURES,
        F.expr("double(churn)").alias("target", metadata=_BINARY_LABEL_METADATA),
        # Single-precision weights sum exactly, regardless of task completion order.
        balanced_weight("churn", class_counts).cast("float").alias("weight"),
    )
    stages = [settings.classifier()]
    return TreeModel.fit(
        train_df,
        sum(class_counts.values()),
        CHURN_FEATURES,
        stages,
        settings.model_type,
    )


def predict(model: TreeModel, customers: DataFrame) -> DataFrame:
    """Add ``churn_probability`` and ``churn_prediction`` (1 if the probability exceeds 0.5)."""
    scored_df = model.score_table(customers, "churn_probability")
    return scored_df.selectExpr("*", "int(churn_probability > 0.5) AS churn_prediction")


def evaluate(model: TreeModel, split: Split) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and ``auc``, on the test set."""
    scored_df = checkpoint(predict(model, split.held_out()))
    auc = area_under_roc(scored_df, "churn", "churn_probability")
    report_df = classification_report(
        scored_df, "churn", "churn_prediction", split.totals
    )
    return report_df.withColumn("auc", F.lit(auc))


def cross_validate(
    split: Split, settings: TreeSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Cross-validate on the training set and report ``auc`` per fold (null if it lacks a class)."""

    def compute_fold_auc(fold: int) -> float | None:
        if not all(fold_sizes[fold] for fold_sizes in split.sizes.values()):
            return None
        scored_df = predict(train(split, settings, without=fold), split.held_out(fold))
        return area_under_roc(scored_df, "churn", "churn_probability")

    spark = split.rows.sparkSession
    folds = range(1, FOLDS + 1)
    parallelism = max_concurrent_fits(spark, sum(split.training_counts().values()))
    fold_aucs = run_concurrently(
        spark, *[partial(compute_fold_auc, fold) for fold in folds], at_once=parallelism
    )
    auc_stats = mean_and_std(fold_aucs)
    rows = [
        (
            fold,
            split.sizes[0][fold] + split.sizes[1][fold],
            split.sizes[1][fold],
            auc,
            *auc_stats,
        )
        for fold, auc in zip(folds, fold_aucs)
    ]
    return create_small_dataframe(spark, rows, _FOLD_REPORT_SCHEMA)


def load_or_train(
    store: ModelStore, customers: DataFrame, place: ModelSpec = slot()
) -> TreeModel:
    """Load the saved model, or train a random forest on the customer profiles and save it."""
    return store.load_or_train(
        place, TreeModel, lambda: train(split_customers(customers))
    )
