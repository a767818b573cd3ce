"""Tests for operator correctness and partition balance under data skew."""

import random
from functools import partial
from itertools import accumulate

import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    create_df,
    get_executed_plan,
    run_reference_sql,
)
from ticketlens.operators import versions
from ticketlens.operators.skew import lookup_join, narrowed_to, running_totals
from ticketlens.plans import customers, dashboards, kpis, landing, streams, text
from ticketlens.streaming import ratings, tickets


def test_keys_are_broadcast_only_up_to_max_keys(spark):
    df = spark.range(10)
    batch_df = create_df(spark, "id long", [(1,), (1,), (None,), (4,)])
    assert collect_by_key(narrowed_to(df, batch_df, "id", max_keys=4)).keys() == {1, 4}
    assert narrowed_to(df, batch_df, "id", max_keys=3) is df


@pytest.mark.parametrize(
    "module, job",
    [
        (versions, landing.tickets_upsert),
        (tickets, streams.stream_enrich_tickets),
        (ratings, streams.stream_rating_kpis),
    ],
)
def test_job_matches_reference_when_batch_exceeds_broadcast_limit(
    spark, awkward_dir, monkeypatch, module, job
):
    monkeypatch.setattr(module, "narrowed_to", partial(narrowed_to, max_keys=0))
    assert_same_rows(
        collect_dicts(job(spark, awkward_dir)),
        run_reference_sql(job.__name__, awkward_dir),
    )


def test_lookup_join_salts_hot_key(spark, many_partitions):
    facts_df = spark.range(0, 3000, 1, 8).selectExpr(
        "id", "IF(id % 3 < 2, 1, nullif(id, 2)) AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "string(id) AS name")
    joined_df = lookup_join(facts_df, lookup_df, "key", rows_per_salt=100)
    assert collect_by_key(joined_df) == collect_by_key(
        facts_df.join(lookup_df, "key", "left")
    )
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 1000


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_sequential_reference(spark, many_partitions, descending):
    rng = random.Random(3)
    teams = [rng.choice([5, 5, None, rng.randrange(20)]) for _ in range(600)]
    rows = [
        (n, team, rng.randint(-3, 3), rng.randrange(999))
        for n, team in enumerate(teams)
    ]
    df = create_df(spark, "id int, team int, amount int, price int", rows)
    options = {"sums": ["amount"], "minima": ["price"], "descending": descending}
    totals = collect_by_key(running_totals(df, ["team"], ["id"], **options))
    assert len(totals) == len(rows)
    for team in set(teams):
        team_rows = sorted((row for row in rows if row[1] == team), reverse=descending)
        ids, _, amounts, prices = zip(*team_rows)
        assert [totals[key]["running_amount"] for key in ids] == list(
            accumulate(amounts)
        )
        assert [totals[key]["running_price"] for key in ids] == list(
            accumulate(prices, min)
        )
        assert {totals[key]["overall_amount"] for key in ids} == {sum(amounts)}


def test_running_totals_distribute_single_group_across_partitions(
    spark, many_partitions
):
    single_group_df = spark.range(4000).selectExpr("id", "1 AS team", "1 AS amount")
    totals_df = running_totals(single_group_df, ["team"], ["id"], sums=["amount"])
    rows = collect_dicts(
        totals_df.selectExpr("id", "running_amount", "spark_partition_id() AS task")
    )
    assert all(row["running_amount"] == row["id"] + 1 for row in rows)
    assert len({row["task"] for row in rows}) >= 4


def test_deduplicates_before_shuffle_and_prunes_text_columns(spark, small_dir):
    plan = get_executed_plan(kpis.csat_score(spark, small_dir))
    assert plan.count("row_number(), 1, Partial") == 2
    assert "description" not in plan and "feedback" not in plan


def test_churn_features_are_partially_aggregated_before_shuffle(spark, small_dir):
    plan = get_executed_plan(customers.churn_features(spark, small_dir))
    assert plan.count("Exchange hashpartitioning(requester_id") == 1
    assert "partial_count" in plan


def test_ticket_terms_uses_single_shuffle_and_no_python_udf(spark, small_dir):
    plan = get_executed_plan(text.ticket_terms(spark, small_dir))
    assert "Python" not in plan
    assert plan.count("Exchange") == 1
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "job",
    [
        dashboards.dashboard_sentiments,
        kpis.csat_from_text,
        customers.satisfaction_target,
    ],
)
def test_global_aggregate_reuses_exchange_and_avoids_cross_join(spark, small_dir, job):
    result = job(spark, small_dir)
    result.collect()
    plan = get_executed_plan(result)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "ReusedExchange" in plan
