"""Job that trains, saves and compares candidate models."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ticketlens.functions.times import TimestampLike
from ticketlens.models import churn, satisfaction, sentiment
from ticketlens.models.sentiment import SentimentModel
from ticketlens.models.training import area_under_roc, regression_errors
from ticketlens.models.trees import (
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    TreeModel,
    TreeSettings,
)
from ticketlens.operators.customers import CHURN_DAYS
from ticketlens.operators.sampling import SEED, TEST_SHARE, Split
from ticketlens.plans.inputs import AS_OF, current_tickets, build_customer_features
from ticketlens.runtime import checkpoint, run_concurrently
from ticketlens.schemas import (
    DOUBLE,
    BOOLEAN,
    LONG,
    STRING,
    build_schema,
    create_small_dataframe,
)
from ticketlens.sources.model_store import ModelStore, ModelSpec
from ticketlens.sources.workspace import Workspace

MODEL_NAMES = (
    "churn_train",
    "churn_boosted",
    "satisfaction_train",
    "satisfaction_boosted",
    "sentiment_train",
    "sentiment_train_labelled",
)
_TREE_TYPES = (RANDOM_FOREST, GRADIENT_BOOSTING)
_REPORT_SCHEMA = build_schema(
    model_name=STRING,
    task=STRING,
    examples=LONG,
    test_rows=LONG,
    quality=DOUBLE,
    best=BOOLEAN,
)


class _CandidateModel(NamedTuple):
    """A model to train on a split, and the test set shared by both candidates for its task."""

    slot: ModelSpec
    split: Split
    train: Callable[[Split], Any]
    test_rows: DataFrame


def model_comparison_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    names: Sequence[str] = MODEL_NAMES,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    as_of: TimestampLike = AS_OF,
    churn_days: int = CHURN_DAYS,
    language: str = "pt",
) -> DataFrame:
    """Train and save two models per task, and report which is better on the same test set.

    In the order of ``names``, these are a random forest and gradient-boosted trees for churn (by
    ROC AUC), the same for satisfaction (by R-squared), and sentiment models trained on ratings and
    on manual labels (by accuracy on labelled tickets outside both training sets). The first model
    of a pair is marked best unless the second scores strictly higher. Pass the best model's name
    as ``model_name`` to the prediction jobs.
    """
    if len(names) != len(MODEL_NAMES) or len(set(names)) < len(names):
        raise ValueError(
            f"Give {len(MODEL_NAMES)} different names, in place of {MODEL_NAMES}."
        )
    store = Workspace(spark, work_dir).models
    labelled = current_tickets(spark, data_dir, labelled=True)
    rated = current_tickets(spark, data_dir, rated=True)
    customers = build_customer_features(labelled, as_of, churn_days)
    churn_split, satisfaction_split, rated_split, labelled_split = run_concurrently(
        spark,
        partial(churn.split_customers, customers, test_share, seed),
        partial(satisfaction.split_customers, customers, test_share, seed),
        partial(
            sentiment.split_examples, sentiment.rated_examples(rated), test_share, seed
        ),
        partial(
            sentiment.split_examples,
            sentiment.labelled_examples(labelled),
            test_share,
            seed,
        ),
    )

    candidates, name_iter = [], iter(names)
    for task, make_spec, split in (
        (churn, partial(churn.slot, churn_days=churn_days), churn_split),
        (satisfaction, satisfaction.slot, satisfaction_split),
    ):
        for model_type in _TREE_TYPES:
            train = partial(task.train, settings=TreeSettings.of(model_type, seed))
            candidates.append(
                _CandidateModel(
                    make_spec(next(name_iter), model_type),
                    split,
                    train,
                    split.held_out(),
                )
            )
    sentiment_test_set = checkpoint(
        labelled_split.held_out().join(rated_split.training(), "id", "left_anti")
    )
    for label_source, split in (sentiment.RATINGS, rated_split), (
        sentiment.GIVEN_LABELS,
        labelled_split,
    ):
        train = partial(sentiment.train, language=language)
        candidates.append(
            _CandidateModel(
                sentiment.slot(next(name_iter), language, label_source),
                split,
                train,
                sentiment_test_set,
            )
        )

    models = run_concurrently(
        spark, *(partial(candidate.train, candidate.split) for candidate in candidates)
    )
    for candidate, model in zip(candidates, models):
        store.save(candidate.slot, model)
    results = run_concurrently(
        spark,
        *(partial(_load_and_evaluate, store, candidate) for candidate in candidates),
    )

    rows = []
    for first, second in zip(results[::2], results[1::2]):
        second_is_better = (
            None not in (first[-1], second[-1]) and second[-1] > first[-1]
        )
        rows += [(*first, not second_is_better), (*second, second_is_better)]
    return create_small_dataframe(spark, rows, _REPORT_SCHEMA)


def _load_and_evaluate(
    store: ModelStore, rival: _CandidateModel
) -> tuple[str, str, int, int, float | None]:
    spec, test_set = rival.slot, rival.test_rows
    if spec.task == churn.NAME:
        scored = churn.predict(store.load(spec, TreeModel), test_set)
        metric = area_under_roc(scored, "churn", "churn_probability")
    elif spec.task == satisfaction.NAME:
        scored = satisfaction.predict(store.load(spec, TreeModel), test_set)
        metric = regression_errors(scored, "satisfaction", "satisfaction_score").r2
    else:
        scored = store.load(spec, SentimentModel).predict(test_set)
        (metric,) = scored.selectExpr("avg(int(label = sentiment_label))").first()
    return (
        spec.name,
        spec.task,
        sum(rival.split.totals.values()),
        test_set.count(),
        metric,
    )
