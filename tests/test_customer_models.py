"""Test the churn and satisfaction models on small customer datasets."""

import pytest
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer

from tests.support import collect_by_key, create_df
from ticketlens.errors import NotEnoughExamples
from ticketlens.models import churn, satisfaction, trees
from ticketlens.models.trees import (
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    TreeModel,
    TreeSettings,
)
from ticketlens.plans.inputs import AS_OF, build_customer_features
from ticketlens.sources.model_store import ModelStore


def create_customer_features_df(spark, last_updates):
    rows = [
        (key, 1, updated_at, key / 100) for key, updated_at in enumerate(last_updates)
    ]
    schema = (
        "requester_id long, priority int, updated_at string, sentiment_score double"
    )
    return build_customer_features(create_df(spark, schema, rows), AS_OF)


def test_too_few_customers_or_unknown_model_type_raises_clear_error(spark):
    customers_df = create_customer_features_df(
        spark, ["2024-01-01", *["2024-12-01"] * 5]
    )
    with pytest.raises(NotEnoughExamples, match="1 churned and 5 did not"):
        churn.split_customers(customers_df)
    with pytest.raises(NotEnoughExamples, match="5 folds; there are 4"):
        satisfaction.split_customers(customers_df)
    with pytest.raises(ValueError, match="model type"):
        TreeSettings.of("perceptron")


def test_auc_is_null_for_single_class_fold(spark):
    split = churn.split_customers(
        create_customer_features_df(spark, ["2024-01-01"] * 2 + ["2024-12-01"] * 9)
    )
    folds = collect_by_key(
        churn.cross_validate(split, TreeSettings(RANDOM_FOREST, 2, 2)), "fold"
    )
    assert [folds[fold]["auc"] for fold in range(1, 6)] == [0.5, None, None, None, None]
    assert (folds[5]["auc_mean"], folds[5]["auc_std"]) == (0.5, 0)


def test_model_round_trip_preserves_features_type_and_scaling(spark, tmp_path):
    customers_df = create_customer_features_df(spark, ["2024-12-01"] * 20)
    features = ["avg_sentiment", "ticket_count"]
    settings = TreeSettings(GRADIENT_BOOSTING, trees=2, max_depth=2)
    trained_model = satisfaction.train(
        satisfaction.split_customers(customers_df), settings, features
    )
    store = ModelStore(spark, str(tmp_path))
    store.save(satisfaction.slot("small", GRADIENT_BOOSTING), trained_model)

    loaded_model = store.load(satisfaction.slot("small"), TreeModel)
    assert (loaded_model.features, loaded_model.model_type) == (
        features,
        GRADIENT_BOOSTING,
    )
    scores = collect_by_key(
        satisfaction.predict(loaded_model, customers_df), "requester_id"
    )
    assert scores == collect_by_key(
        satisfaction.predict(trained_model, customers_df), "requester_id"
    )
    assert scores[0]["satisfaction_score"] < 3 < 7 < scores[19]["satisfaction_score"]


def test_tree_pruning_is_disabled_by_default(spark):
    assert TreeSettings.of(RANDOM_FOREST).regressor().getMinInfoGain() == 0
    assert (
        TreeSettings(RANDOM_FOREST, 1, 1, min_gain=0.5).regressor().getMinInfoGain()
        == 0.5
    )


class PartitionRecorder(Estimator):
    """Stub estimator that records the training rows in each partition."""

    def _fit(self, df):
        self.tasks = df.select("target", "requester_id").rdd.glom().collect()
        return SQLTransformer()


def get_partition_layout(spark, row_count: int, partitions: int = 1) -> list[list]:
    columns = (
        "id AS requester_id",
        "id % 3 AS ticket_count",
        "double(id % 3) AS target",
    )
    recorder = PartitionRecorder()
    customers_df = spark.range(0, 200, 1, partitions).selectExpr(*columns)
    TreeModel.fit(customers_df, row_count, ["ticket_count"], [recorder], RANDOM_FOREST)
    return recorder.tasks


@pytest.mark.parametrize("count, tasks", [(5_400, 3), (640_000, 12), (3_840_000, 24)])
def test_training_partition_count_grows_sublinearly_with_row_count(spark, count, tasks):
    assert len(get_partition_layout(spark, count)) == tasks


def test_large_folds_are_fitted_sequentially(spark):
    assert trees.max_concurrent_fits(spark, 1_000) >= 6
    assert trees.max_concurrent_fits(spark, 10**9) == 1


def test_large_training_partitions_are_sorted_and_independent_of_input_partitioning(
    spark,
):
    partitions = get_partition_layout(spark, 640_000)
    assert (
        all(rows == sorted(rows) for rows in partitions)
        and sum(map(len, partitions)) == 200
    )
    assert partitions == get_partition_layout(spark, 640_000, partitions=7)
