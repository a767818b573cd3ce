"""Tests for sample sizes, split sizes and the error bounds of approximate aggregations."""

import math
from collections import Counter, defaultdict

import pytest

from tests import plain_text
from tests.support import (
    collect_by_key,
    collect_dicts,
    create_df,
    latest_by_id,
    run_reference_sql,
)
from ticketlens.operators import sampling
from ticketlens.operators.preparation import parse_timestamps
from ticketlens.operators.ratings import estimate_distinct_counts
from ticketlens.operators.sampling import split_rows
from ticketlens.plans import customers, kpis, ratings, sentiment
from ticketlens.sources.raw import RawTables


def test_split_has_exact_sizes_and_is_independent_of_partitioning(spark):
    sizes = {"single": 1, "pair": 2, "fifteen": 15, "many": 3001}
    labels = [label for label, size in sizes.items() for _ in range(size)]
    df = create_df(spark, "id long, label string", enumerate(labels))
    split = split_rows(df, "id", "label")
    assignments = collect_by_key(split.rows)

    counts = Counter((row["label"], row["fold"]) for row in assignments.values())
    assert {
        label: [counts[label, fold] for fold in range(6)] for label in sizes
    } == split.sizes
    assert split.sizes == {
        "single": [0, 1, 0, 0, 0, 0],
        "pair": [1, 1, 0, 0, 0, 0],
        "fifteen": [3, 3, 3, 2, 2, 2],
        "many": [601, 480, 480, 480, 480, 480],
    }
    assert (
        collect_by_key(split_rows(df.repartition(5), "id", "label").rows) == assignments
    )
    assert collect_by_key(split_rows(df, "id", "label", seed=1).rows) != assignments


def test_stratified_split_holds_out_random_fifth_of_each_label(spark, medium_dir):
    split = collect_by_key(sentiment.stratified_split(spark, medium_dir))
    labels = {
        row["id"]: row["label"] for row in plain_text.load_training_examples(medium_dir)
    }
    assert {key: row["label"] for key, row in split.items()} == labels
    test_ids = [key for key, row in split.items() if row["split"] == "test"]
    for label, total in Counter(labels.values()).items():
        assert abs(sum(labels[key] == label for key in test_ids) - total / 5) < 1
    median_id = sorted(labels)[len(labels) // 2]
    assert 0.4 < sum(key < median_id for key in test_ids) / len(test_ids) < 0.6


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_explanation_sample_is_uniform_across_customers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    population = {
        row["requester_id"]: row
        for row in run_reference_sql("churn_features", data_dir)
    }
    sample = collect_by_key(
        customers.explanation_sample(spark, data_dir), "requester_id"
    )
    assert len(sample) == min(100, len(population))
    for rank, key in enumerate(sorted(sample)):
        assert sample[key] == pytest.approx(
            {c: value or 0 for c, value in population[key].items()}
        )
        assert (
            abs(rank / len(sample) - sorted(population).index(key) / len(population))
            < 0.2
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approx_percentiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    tickets = latest_by_id(data_dir, "tickets")
    hours_by_priority = defaultdict(list)
    for row in run_reference_sql("normalize_dates", data_dir):
        if tickets[row["id"]]["status"] == 4 and row["response_hours"] is not None:
            hours_by_priority[tickets[row["id"]]["priority"]].append(
                row["response_hours"]
            )
    estimates = collect_by_key(kpis.sla_percentiles_approx(spark, data_dir), "priority")
    assert {p: row["ticket_count"] for p, row in estimates.items()} == {
        priority: len(values) for priority, values in hours_by_priority.items()
    }
    for priority, values in hours_by_priority.items():
        values, n = sorted(values), len(values)
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) * n / 100), 1)
            max_rank = min(math.ceil((percentile + 0.5) * n / 100) + 1, n)
            assert (
                values[min_rank - 1]
                <= estimates[priority][f"p{percentile}_hours"]
                <= values[max_rank - 1]
            )


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approx_distinct_counts_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ratings_by_period = defaultdict(list)
    for rating in collect_dicts(
        parse_timestamps(RawTables(spark, data_dir).rows("satisfaction_ratings"))
    ):
        ratings_by_period["all"].append(rating)
        ratings_by_period[str(rating["created_at"] or "unknown")[:7]].append(rating)
    estimates = collect_by_key(ratings.rated_tickets_approx(spark, data_dir), "period")
    assert estimates.keys() == ratings_by_period.keys()
    for period, period_ratings in ratings_by_period.items():
        for metric, column in (
            ("rated_tickets", "ticket_id"),
            ("rating_users", "user_id"),
        ):
            exact_count = len({rating[column] for rating in period_ratings} - {None})
            assert estimates[period][metric] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_duplicates_do_not_change_high_cardinality_estimate(spark):
    ratings_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "id AS ticket_id", "bigint(NULL) AS user_id", "'2024-01-01' AS created_at"
    )
    baseline = collect_by_key(estimate_distinct_counts(ratings_df), "period")
    assert baseline["all"]["rated_tickets"] == pytest.approx(60_000, rel=0.03)
    assert baseline["all"]["rating_users"] == 0
    assert (
        collect_by_key(
            estimate_distinct_counts(ratings_df.union(ratings_df).repartition(3)),
            "period",
        )
        == baseline
    )


def test_bucket_refinement_does_not_change_split(spark, monkeypatch):
    df = spark.range(30_000).selectExpr("id", "id % 3 = 0 AS kind")
    coarse = sampling.split_rows(df, "id", "kind")
    monkeypatch.setattr(sampling, "_MOST_ROWS_PER_SORT", 0)
    refined = sampling.split_rows(df, "id", "kind")
    assert refined.sizes == coarse.sizes
    assert df.filter(refined.fold != coarse.fold).isEmpty()
