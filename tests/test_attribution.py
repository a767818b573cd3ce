"""Test Shapley values and local surrogates against brute-force results on a small random forest."""

from itertools import permutations, product

import numpy as np
import pytest

from tests.support import collect_by_key, collect_dicts, create_df, get_executed_plan
from ticketlens.models import attribution, surrogates, trees
from ticketlens.models.trees import RANDOM_FOREST, TreeModel, TreeSettings

FEATURES = ["a", "b", "c", "unused"]


def create_customers_df(spark, points):
    schema = ", ".join(["requester_id long", *(f"{name} double" for name in FEATURES)])
    return create_df(spark, schema, [(key, *point) for key, point in enumerate(points)])


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    return np.random.default_rng(5).random((200, 4))


@pytest.fixture(scope="module")
def model(spark, points) -> TreeModel:
    train_df = create_customers_df(spark, points * [1, 1, 1, 0]).selectExpr(
        "*", "4 * a - 2 * b * c AS target"
    )
    forest = TreeSettings(RANDOM_FOREST, trees=4, max_depth=5).regressor()
    return TreeModel.fit(train_df, len(points), FEATURES, [forest], RANDOM_FOREST)


def scores(spark, model, points) -> np.ndarray:
    scored_by_id = collect_by_key(
        model.score(create_customers_df(spark, points), "score"), "requester_id"
    )
    return np.array([scored_by_id[key]["score"] for key in range(len(points))])


def test_shapley_values_match_brute_force(spark, model, points):
    customer, background = points[0], points[1:17]
    coalitions = list(product([False, True], repeat=4))
    masked_points = [
        np.where(mask, customer, baseline)
        for mask in coalitions
        for baseline in background
    ]
    coalition_values = dict(
        zip(
            coalitions, scores(spark, model, masked_points).reshape(16, -1).mean(axis=1)
        )
    )
    expected = dict.fromkeys(FEATURES, 0.0)
    for order in permutations(FEATURES):
        prefix_values = [
            coalition_values[tuple(name in order[:n] for name in FEATURES)]
            for n in range(5)
        ]
        for name, contribution in zip(order, np.diff(prefix_values)):
            expected[name] += contribution / 24

    input_dfs = create_customers_df(spark, [customer]), create_customers_df(
        spark, background
    )
    for orders, tolerance in ((None, 1e-9), (1, 0.1)):
        values = collect_by_key(
            attribution.shapley_values(model, *input_dfs, orders=orders), "feature"
        )
        actual = {name: row["contribution"] for name, row in values.items()}
        assert actual == pytest.approx(expected, abs=tolerance)
        assert actual["unused"] == 0
        assert values["a"]["base_value"] == pytest.approx(
            coalition_values[coalitions[0]]
        )
        assert values["a"]["score"] == pytest.approx(coalition_values[coalitions[-1]])
        assert sum(actual.values()) == pytest.approx(
            coalition_values[coalitions[-1]] - coalition_values[coalitions[0]]
        )


def test_shapley_grid_lookup_avoids_aggregation_and_matches_fallback(
    spark, model, points, monkeypatch
):
    customers_df = create_customers_df(spark, points)
    lookup_df = attribution.shapley_values(model, customers_df, customers_df)
    assert "Aggregate" not in get_executed_plan(lookup_df)
    monkeypatch.setattr(trees, "MOST_CELLS", 0)
    fallback_df = attribution.shapley_values(model, customers_df, customers_df)
    assert "Aggregate" in get_executed_plan(fallback_df)
    for actual, expected in zip(
        sorted(lookup_df.collect()), sorted(fallback_df.collect()), strict=True
    ):
        assert actual.asDict() == pytest.approx(expected.asDict(), abs=2e-12)


def test_feature_importance_returns_ranked_top_n(spark, model, points):
    ranked = collect_dicts(
        attribution.feature_importance(
            model, create_customers_df(spark, points), top_n=3
        )
    )
    positions = {row["feature"]: row["position"] for row in ranked}
    assert positions.keys() == {"a", "b", "c"} and positions["a"] == 1
    assert {row["sample_rows"] for row in ranked} == {100}


def test_feature_importance_equals_mean_absolute_shapley_value(spark, model, points):
    customers_df = create_customers_df(spark, points[:50])
    exact_df = attribution.shapley_values(
        model, customers_df, customers_df, orders=None
    )
    expected_df = (
        exact_df.selectExpr("feature", "abs(contribution) AS size")
        .groupBy("feature")
        .avg("size")
    )
    importance_df = attribution.feature_importance(model, customers_df).select(
        "feature", "importance"
    )
    assert dict(importance_df.collect()) == pytest.approx(dict(expected_df.collect()))


def test_surrogate_matches_weighted_least_squares(spark, model, points):
    customers_df = create_customers_df(spark, points)
    fit = collect_by_key(
        surrogates.fit_local_surrogates(model, customers_df).filter("requester_id = 0"),
        "feature",
    )
    samples_df = surrogates.build_neighbourhoods(customers_df, FEATURES).filter(
        "requester_id = 0"
    )
    weights, *columns = np.array(samples_df.select("weight", *FEATURES).collect()).T

    steps = np.abs(points - points.mean(axis=0)).mean(axis=0)
    offsets = (np.transpose(columns) - points[0]) / steps
    y = scores(spark, model, np.transpose(columns))
    x = np.c_[offsets, np.ones(len(offsets))]
    sqrt_weights = np.sqrt(weights)
    coefficients, (ss_residual,), *_ = np.linalg.lstsq(
        x * sqrt_weights[:, None], y * sqrt_weights, rcond=None
    )
    ss_total = weights @ (y - np.average(y, weights=weights)) ** 2

    assert [fit[name]["weight"] for name in FEATURES] == pytest.approx(
        coefficients[:-1], abs=1e-7
    )
    assert fit["a"]["local_prediction"] == pytest.approx(coefficients[-1])
    assert fit["a"]["local_r2"] == pytest.approx(1 - ss_residual / ss_total)
    assert fit["a"]["position"] == 1


def test_surrogate_grid_lookup_avoids_aggregation_and_matches_fallback(
    spark, points, monkeypatch
):
    features = ["ticket_count", "reopened_count", "c", "constant"]
    customers_df = create_customers_df(spark, points).selectExpr(
        "*",
        "ceil(20 * a) AS ticket_count",
        "ceil(20 * a * b) AS reopened_count",
        "1D AS constant",
    )
    train_df = customers_df.selectExpr(
        "*", "ticket_count * c - reopened_count AS target"
    )
    forest = TreeSettings(RANDOM_FOREST, trees=4, max_depth=5).regressor()
    model = TreeModel.fit(train_df, len(points), features, [forest], RANDOM_FOREST)

    lookup_df = surrogates.fit_local_surrogates(model, customers_df)
    assert "Aggregate" not in get_executed_plan(
        lookup_df
    ) and "Window" not in get_executed_plan(lookup_df)
    monkeypatch.setattr(trees, "MOST_CELLS", 0)
    fallback_df = surrogates.fit_local_surrogates(model, customers_df)
    assert "Aggregate" in get_executed_plan(fallback_df)
    for actual, expected in zip(
        sorted(lookup_df.collect()), sorted(fallback_df.collect()), strict=True
    ):
        assert actual.asDict() == pytest.approx(expected.asDict(), abs=1e-9)


class InteractionModelStub:
    """Stub model in which ``a`` increases the score when ``b`` is low and decreases it otherwise."""

    features = FEATURES

    def score(self, df, output_col):
        return df.selectExpr("*", f"IF(b < 0.5, 3 * a, -2 * a) AS {output_col}")


def test_surrogates_recover_known_local_effect(spark, points):
    fits = collect_dicts(
        surrogates.fit_local_surrogates(
            InteractionModelStub(), create_customers_df(spark, points), top_n=2
        )
    )
    assert len(fits) == 2 * len(points)
    for row in fits:
        b = points[row["requester_id"], 1]
        if abs(b - 0.5) > 0.3:
            slope = 0 if row["position"] == 2 else 3 if b < 0.5 else -2
            assert (row["feature"] == "a") == (row["position"] == 1)
            assert row["weight"] == pytest.approx(slope * row["feature_step"], abs=1e-9)
            assert row["local_prediction"] == pytest.approx(row["prediction"])


def test_perturbed_samples_respect_feature_constraints(spark):
    features = ["ticket_count", "reopened_count", "negative_rate"]
    schema = "requester_id long, ticket_count long, reopened_count long, negative_rate double"
    customers_df = create_df(
        spark, schema, [(1, 1, 1, 0.0), (2, 3, 0, 1.0), (3, 900, 40, 0.2)]
    )
    samples = (
        surrogates.build_neighbourhoods(customers_df, features)
        .select(features)
        .collect()
    )
    assert len(set(samples)) > 30
    for ticket_count, reopened_count, negative_rate in samples:
        assert ticket_count in range(1, 901) and reopened_count in range(
            min(int(ticket_count), 40) + 1
        )
        assert 0 <= negative_rate <= 1
