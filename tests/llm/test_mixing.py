import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sample_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from ticketlens.llm import jobs, mixing


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_valid_mix(result_df, rows):
    """Validate the sampled mix against the input ``rows`` of ``(doc_id, text, source)``."""
    actual_rows = result_df.collect()
    source_sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        source_sizes[source] += count_words(text)
    targets = compute_expected_targets(source_sizes)
    expected = Counter(
        (doc_id, count_words(text), source) for doc_id, text, source in rows
    )
    assert (
        Counter((row.doc_id, row.size, row.source) for row in actual_rows) == expected
    )
    for row in actual_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert row.size == 0 or abs(row.copies - row.target / row.source_size) < 1
        sampled_words[row.source] += row.taken
    for source, target in targets.items():
        max_doc_size = max(row.size for row in actual_rows if row.source == source)
        assert abs(sampled_words[source] - target) <= max_doc_size / 2 + 1e-6


def test_source_mix_meets_targets_on_sample_data(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in sample_rows(medium_dir)
    ]
    assert_valid_mix(jobs.source_mix(spark, medium_dir), rows)


def test_deep_tree_mix_of_edge_cases_is_independent_of_partitioning(
    spark, no_broadcasts
):
    skewed_rows = [
        (100 + i, generate_text(i, 20 + i % 300), "en", "hot") for i in range(200)
    ]
    rows = [
        *make_edge_case_rows(),
        *skewed_rows,
        *[(99, "one row", "en", "hot")] * 25,
        (98, None, None, "empty"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    plan_df = mixing.plan_mix(docs_df, (3, 1, 2), fan_in=7)
    assert_valid_mix(
        mixing.count_sampled_words(plan_df), [(row[0], row[1], row[3]) for row in rows]
    )
    single_partition_plan_df = mixing.plan_mix(
        create_documents_df(spark, rows[::-1], partitions=1), (3, 1, 2), fan_in=7
    )
    assert collect_sorted_tuples(
        single_partition_plan_df, "row_hash", "copies"
    ) == collect_sorted_tuples(plan_df, "row_hash", "copies")

    mixed_df = mixing.apply_mix(docs_df, plan_df)
    planned_copies = Counter()
    for entry in plan_df.collect():
        planned_copies[entry.doc_id, entry.source] += entry.copies
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(collect_sorted_tuples(mixed_df, "doc_id", "source")) == +planned_copies
    )


def test_named_weights_cap_targets_and_redistribute_excess(spark):
    source_sizes = {"small": 10, "large": 100, None: 100, "unlisted": 30}
    rows = [
        (i, generate_text(i, size), "en", source)
        for i, (source, size) in enumerate(source_sizes.items())
    ]
    plan_df = mixing.plan_mix(
        create_documents_df(spark, rows), {"small": 4, "large": 3, None: 1}, budget=1.0
    )
    targets = {entry.source: entry.target for entry in plan_df.collect()}
    assert targets == {"small": 20, "large": 165, None: 55, "unlisted": 0}


def test_pivotal_round_preserves_total_and_expected_values():
    rng = random.Random(0)
    sizes = [90, 40, 40, 7, 3, 0]
    num_trials = 20_000
    initial_masses, means = [0.3 * size for size in sizes], [0.0] * len(sizes)
    for _ in range(num_trials):
        masses = initial_masses.copy()
        fractional_index = mixing.pivotal_round(
            sizes, masses, [rng.random() for _ in sizes]
        )
        assert abs(sum(masses) - sum(initial_masses)) < 1e-9
        assert all(
            masses[i] in (0, sizes[i])
            for i in range(len(sizes))
            if i != fractional_index
        )
        means = [mean + mass / num_trials for mean, mass in zip(means, masses)]
    assert means == pytest.approx(initial_masses, rel=0.04)


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.count_sampled_words(
            mixing.plan_mix(create_documents_df(spark, []), (3, 1, 2))
        ).count()
        == 0
    )
