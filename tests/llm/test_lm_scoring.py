import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sample_rows,
    with_conflicting_columns,
)
from ticketlens.llm import jobs
from ticketlens.llm.lattice import Lattice, Trie, Vocabulary
from ticketlens.llm.lm_scoring import score_texts

SCORES = {
    "▁": -2.0,
    "a": -1.5,
    "b": -2.5,
    "▁a": -3.0,
    "ab": -2.0,
    "bab": -4.0,
    "é": -5.0,
}
VOCABULARY = Vocabulary.of_scores(SCORES)
WEIGHTS = dict(zip(VOCABULARY.pieces, np.exp(VOCABULARY.log_weights)))
WORDS = ["ababab", "a", "", "béb", "日z"]


def enumerate_segmentations(data: bytes):
    if not data:
        yield []
    for size in range(1, len(data) + 1):
        if data[:size] in WEIGHTS:
            yield from (
                [data[:size], *rest] for rest in enumerate_segmentations(data[size:])
            )


def get_weighted_segmentations(token: bytes):
    segmentations = enumerate_segmentations(b" " + token) if token else [[b""]]
    return [
        (path, math.prod(WEIGHTS[piece] for piece in path)) for path in segmentations
    ]


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def compute_unigram_baseline(rows):
    """Yield the exact-match columns and unigram score for each ``(doc_id, text, held_out)``."""
    counts = Counter(
        token for _, text, held_out in rows if not held_out for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text, held_out in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield (
            doc_id,
            held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        ), base_score


def assert_matches_unigram_baseline(scored_rows, input_rows):
    def sort_and_unzip(pairs):
        return zip(*sorted(pairs, key=lambda pair: (repr(pair[0]), pair[1])))

    actual_values, actual_scores = sort_and_unzip(
        (tuple(row[:5]), row.base_score) for row in scored_rows
    )
    expected_values, expected_scores = sort_and_unzip(
        compute_unigram_baseline(input_rows)
    )
    assert actual_values == expected_values
    assert actual_scores == pytest.approx(expected_scores, rel=1e-9)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


@pytest.fixture(params=[2, 100], ids=["many bands", "one band"])
def lattice(request, monkeypatch):
    monkeypatch.setattr("ticketlens.llm.lattice._OFFSETS_PER_BAND", request.param)
    return Lattice(Trie.of(VOCABULARY.pieces), pa.array(WORDS))


def test_forward_algorithm_sums_over_all_segmentations(lattice):
    expected = [
        math.log(sum(weight for _, weight in get_weighted_segmentations(word.encode())))
        for word in WORDS
    ]
    assert lattice.log_probabilities(VOCABULARY.log_weights) == pytest.approx(expected)
    assert sum(WEIGHTS.values()) == pytest.approx(1)


def test_expected_counts_weight_segmentations_by_posterior(lattice):
    word_counts = np.array([3, 1, 7, 2, 5])
    expected = Counter()
    for word, count in zip(WORDS, word_counts):
        segmentations = get_weighted_segmentations(word.encode())
        for path, weight in segmentations:
            for piece in path:
                expected[piece] += (
                    count * weight / sum(weight for _, weight in segmentations)
                )
    piece_counts = lattice.expected_counts(VOCABULARY.log_weights, word_counts)
    assert piece_counts == pytest.approx(
        [expected[piece] for piece in VOCABULARY.pieces]
    )


@pytest.mark.parametrize("broadcast_words", [1, 4, 1000])
def test_score_equals_log_marginal_likelihood_for_any_broadcast_limit(
    spark, broadcast_words
):
    texts = ["a AB ab\tbab", "a a a É é", "", "abab a"]
    docs = create_documents_df(spark, enumerate(texts))
    scored_df = score_texts(
        docs, VOCABULARY, F.expr("doc_id = 3"), broadcast_words=broadcast_words
    )
    results = scored_df.orderBy("doc_id").collect()
    marginals = [
        [
            sum(weight for _, weight in get_weighted_segmentations(t))
            for t in tokenize(text)
        ]
        for text in texts
    ]
    assert [row.score for row in results] == pytest.approx(
        [sum(np.log10(m)) for m in marginals]
    )
    assert_matches_unigram_baseline(
        results, [(i, text, i == 3) for i, text in enumerate(texts)]
    )


def test_refitting_improves_held_out_scores_on_sample_data(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"], zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2)
        for row in sample_rows(small_dir)
    ]
    refitted = jobs.lattice_scores(spark, small_dir).collect()
    pretrained = jobs.lattice_scores(spark, small_dir, refits=0).collect()
    assert_matches_unigram_baseline(refitted, rows)
    score_before, score_after = (
        sum(r.score for r in run if r.held_out) for run in (pretrained, refitted)
    )
    assert score_after > 0.8 * score_before


def test_handles_edge_case_rows(spark, many_partitions):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    scored_df = score_texts(
        docs, VOCABULARY, F.expr("doc_id > 4"), refits=1, broadcast_words=5_000
    )
    rows = [
        (doc_id, text, (doc_id or 0) > 4) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_matches_unigram_baseline(scored_df.collect(), rows)


def test_held_out_rows_are_excluded_from_training(spark):
    (row,) = score_texts(
        create_documents_df(spark, [(1, "a")]), VOCABULARY, F.lit(True), refits=1
    ).collect()
    marginal = (
        sum(weight for _, weight in get_weighted_segmentations(b"a")) * WEIGHTS[b""]
    )
    assert tuple(row) == (1, True, 2, 0, 0, 0.0, pytest.approx(math.log10(marginal)))


def test_empty_input_returns_no_rows(spark):
    assert (
        score_texts(
            create_documents_df(spark, []), VOCABULARY, F.lit(False), refits=1
        ).collect()
        == []
    )
