"""Test that a model's lookup grid returns the same scores as Spark ML."""

import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler

from tests.support import create_df, get_executed_plan
from ticketlens.models import churn, satisfaction
from ticketlens.models.trees import (
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    TreeModel,
    TreeSettings,
)


@pytest.mark.parametrize("model_type", [RANDOM_FOREST, GRADIENT_BOOSTING])
@pytest.mark.parametrize("is_classifier", [True, False])
def test_grid_scores_match_model_scores(spark, model_type, is_classifier):
    rng = np.random.default_rng(3)
    train_points = np.c_[rng.normal(size=200), rng.integers(0, 6, 200), np.ones(200)]
    # Half-integer values fall exactly on the split thresholds between integer counts.
    test_points = np.c_[
        rng.normal(0, 3, 300), rng.integers(-2, 14, 300) / 2, rng.random(300)
    ]
    points = np.vstack([train_points, test_points])
    schema = "requester_id long, a double, b double, c double"
    features_df = create_df(
        spark, schema, [(key, *point) for key, point in enumerate(points)]
    )

    settings = TreeSettings(model_type, trees=3, max_depth=4)
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled")
    target_expr = "a * b - 7"
    stages = [scaler, settings.regressor().setFeaturesCol("scaled")]
    if is_classifier:
        target_expr = "double(sin(3 * a + b) > 0)"
        stages = [settings.classifier()]
    labelled_df = features_df.selectExpr(
        "*", f"{target_expr} AS target", "1 + b AS weight"
    )
    model = TreeModel.fit(
        labelled_df.filter("requester_id < 200"), 200, "abc", stages, model_type
    )

    grid = model.grid(spark)
    expected = [
        row.score for row in sorted(model.score(features_df, "score").collect())
    ]
    assert grid.scores(grid.offsets(points).sum(axis=1)) == pytest.approx(
        expected, abs=1e-13
    )


@pytest.mark.parametrize(
    ("task", "output"),
    [(churn, "churn_probability"), (satisfaction, "satisfaction_score")],
)
def test_large_input_uses_grid_lookup_and_matches_model_scores(spark, task, output):
    customers_df = spark.range(0, 210_000, numPartitions=3).selectExpr(
        "id AS requester_id",
        "IF(id % 11 = 0, NULL, sin(id)) AS a",
        "id % 7 AS b",
        "double(sin(id) + id % 3 > 1) AS target",
        "1D AS weight",
    )
    small_df = customers_df.filter("requester_id < 200")
    settings = TreeSettings(RANDOM_FOREST, trees=10, max_depth=3)
    stage = settings.classifier() if task is churn else settings.regressor()
    model = TreeModel.fit(small_df, 200, "ab", [stage], RANDOM_FOREST)

    scored_df = task.predict(model, customers_df)
    assert "looked_up" in get_executed_plan(scored_df)
    comparison_df = model.score(scored_df, "walked")
    count, max_error = comparison_df.selectExpr(
        f"count({output})", f"max(abs({output} - walked))"
    ).first()
    assert count == 210_000 and max_error < 1e-13
    assert "looked_up" not in get_executed_plan(task.predict(model, small_df))
