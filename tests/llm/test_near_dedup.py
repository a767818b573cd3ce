from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    sample_rows,
    compute_component_ids,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from ticketlens.llm import jobs
from ticketlens.llm.near_dedup import (
    BandingConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from ticketlens.llm.probminhash import Shingles

PAIRS = [
    (generate_text(1, 200), replace_random_words(generate_text(1, 200), 1, changes=6)),
    (generate_text(2, 50) + " a" * 100, generate_text(2, 50) + " a" * 20),
    (
        "a b c d e " * 9 + generate_text(3, 20),
        "A b c d e " * 3 + generate_text(3, 20) * 2,
    ),
    ("one shingle", "ONE\n shingle "),
    ("one shingle", "another"),
]


def shingle_counts(text):
    words = text.lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        count
        / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pair_counts.items())
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


def brute_force_dedup(rows):
    shingles_by_id = {doc_id: shingle_counts(text) for doc_id, text in rows}
    candidate_pairs = [
        (a, b)
        for a, b in combinations(shingles_by_id, 2)
        if shingles_by_id[a].keys() & shingles_by_id[b].keys()
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if probability_jaccard(shingles_by_id[a], shingles_by_id[b]) > 0.8 - 1e-12
    ]
    component_ids = compute_component_ids(shingles_by_id, edges)
    component_sizes = Counter(component_ids.values())
    return sort_rows(
        (i, component_ids[i], component_sizes[component_ids[i]], i == component_ids[i])
        for i in shingles_by_id
    )


@pytest.mark.parametrize("texts", PAIRS, ids=range(len(PAIRS)))
def test_signatures_approximate_exact_similarity(texts):
    exact_similarity = probability_jaccard(*map(shingle_counts, texts))
    shingles = Shingles.of(pa.array(texts), 5)
    left_signature, right_signature = shingles.signatures(8192, seed=0)
    assert shingles.similarity(0, 1) == pytest.approx(exact_similarity)
    assert (left_signature == right_signature).mean() == pytest.approx(
        exact_similarity, abs=0.025
    )


def test_signatures_are_independent_of_batching():
    texts = [text for pair in PAIRS for text in pair]
    batch_signatures = Shingles.of(pa.array(texts), 5).signatures(192, seed=0)
    for text, signature in zip(texts, batch_signatures):
        assert (
            Shingles.of(pa.array([text]), 5).signatures(192, seed=0) == signature
        ).all()


def test_matches_brute_force_on_sample_data(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows(small_dir)]
    assert collect_sorted_tuples(
        jobs.near_duplicates(spark, small_dir)
    ) == brute_force_dedup(rows)


def test_split_buckets_match_brute_force(spark, no_broadcasts):
    near_duplicates = [
        replace_random_words(generate_text(0, 150), seed) for seed in range(40)
    ]
    # A shared passage causes many bucket collisions, but each text only matches its suffixed copy.
    colliding_texts = [
        f"{generate_text(1, 100)} {generate_text(100 + i, 15)}" for i in range(30)
    ]
    colliding_texts += [f"{text} z" for text in colliding_texts]
    words = generate_text(2, 200).split()
    chained_texts = [" ".join(words[start : start + 100]) for start in range(0, 80, 8)]
    threshold_texts = [
        " ".join(generate_text(3, 104).split()[:length]) for length in (104, 84, 67)
    ]
    rows = [
        (i * 37 % 211, text)
        for i, text in enumerate(
            near_duplicates + colliding_texts + chained_texts + threshold_texts
        )
    ]
    banding = BandingConfig(bands=16, band_registers=1, block_rows=8)
    assert collect_sorted_tuples(
        mark_near_duplicates(create_documents_df(spark, rows), banding)
    ) == brute_force_dedup(rows)


def test_handles_edge_case_rows(spark):
    duplicate_rows = [
        (20, replace_random_words(generate_text(9, 30_000), 0, changes=200)),
        (21, generate_text(7, 40).upper()),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + duplicate_rows)
    )
    expected = [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 1, 3, False),
        *[(4, 4, 2, True)] * 2,
    ]
    expected += [
        (-9, -9, 2, True),
        (20, -9, 2, False),
        (21, 21, 2, True),
        (None, 21, 2, False),
    ]
    expected += [(doc_id, doc_id, 1, True) for doc_id in (5, 5, None, 10, 2**62)]
    assert collect_sorted_tuples(mark_near_duplicates(docs_df)) == sort_rows(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        zip([1, 4, -9, 21, 5, 5, None, 10, 2**62])
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).count() == 0
