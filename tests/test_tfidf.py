"""Tests for term counting and TF-IDF weighting."""

import random

import numpy as np
import pytest

from tests.support import create_df, get_executed_plan
from ticketlens.functions.terms import normalize_for_tokenization, get_stop_words, words
from ticketlens.models import tfidf
from ticketlens.models.term_index import split_words


def test_terms_are_counted_per_row_without_shuffle(spark):
    rows = [
        (1, ["b", "a", "b", "b a", "b"]),
        (2, []),
        (3, None),
        (4, ["é"]),
        (5, [None, "a", "a"]),
    ]
    counts_df = tfidf.count_terms(
        create_df(spark, "id long, terms array<string>", rows)
    )
    expected = [(1, "a", 1), (1, "b", 3), (1, "b a", 1), (4, "é", 1), (5, "a", 2)]
    assert sorted(map(tuple, counts_df.collect())) == expected
    assert counts_df.dtypes == [
        ("id", "bigint"),
        ("term", "string"),
        ("occurrences", "int"),
    ]
    assert "Aggregate" not in get_executed_plan(
        counts_df
    ) and "Exchange" not in get_executed_plan(counts_df)


@pytest.mark.parametrize("partitions", [1, 7])
def test_token_batches_give_same_vocabulary_and_vectors_as_materialized_terms(
    spark, partitions
):
    texts = [
        "loja boa boa",
        "boa loja boa",
        None,
        "",
        "boa boa ação",
        "ação loja",
        "loja de boa",
    ]
    texts_df = create_df(
        spark, "id long, cleaned_text string", enumerate(texts)
    ).repartition(partitions)
    terms_df = tfidf.with_terms(texts_df)
    tokenized_df = texts_df.withColumn("words", words("cleaned_text"))
    vocabulary = tfidf.Vocabulary.fit_words(tokenized_df, len(texts), max_terms=4)
    assert vocabulary == tfidf.Vocabulary.fit(terms_df, len(texts), max_terms=4)

    token_lists = tokenized_df.orderBy("id").toArrow()["words"].combine_chunks()
    actual = {
        (key, vocabulary.terms[index]): weight
        for key, vector in enumerate(
            vocabulary.index().vectors(token_lists).to_pylist()
        )
        for index, weight in zip(vector["indices"], vector["values"])
    }
    expected = {
        (row.id, row.term): row.weight for row in vocabulary.weights(terms_df).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-15)


@pytest.mark.parametrize("language", ["pt", "en"])
def test_batch_tokenizer_matches_regex_tokenizer(spark, language):
    # Generate random synthetic texts.
    rng = random.Random(7)
    fragments = [*"aZ7_ .-\t\x00\x1féİΣḰ ²\U0001d400", "De", "the"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(9_000)),
    ]
    texts_df = create_df(spark, "id long, text string", enumerate(texts))
    tokenized_df = texts_df.select(
        normalize_for_tokenization("text"), words("text", language)
    )
    batch, expected = (
        column.combine_chunks() for column in tokenized_df.toArrow().columns
    )
    for row_slice in (slice(None), slice(0, 2), slice(100, 200)):
        actual = split_words(batch[row_slice], get_stop_words(language))
        assert actual.to_pylist() == expected[row_slice].to_pylist()


def test_fit_texts_matches_fit_and_bags_match_vectors(spark):
    texts = [
        "Loja boa, boa",
        "boa loja boa",
        None,
        "boa boa ação",
        "ação de loja",
        "outra",
    ]
    texts_df = create_df(
        spark, "id long, cleaned_text string", enumerate(texts)
    ).repartition(4)
    vocabulary = tfidf.Vocabulary.fit_texts(texts_df, len(texts))
    assert vocabulary == tfidf.Vocabulary.fit(tfidf.with_terms(texts_df), len(texts))

    index = vocabulary.index()
    token_lists = texts_df.select(words("cleaned_text")).toArrow()[0]
    token_lists = token_lists.combine_chunks()
    for bag, vector in zip(
        index.bags(token_lists).to_pylist(), index.vectors(token_lists).to_pylist()
    ):
        term_indices, counts = np.unique(np.int32(bag["indices"]), return_counts=True)
        assert term_indices.tolist() == vector["indices"]
        assert list(counts * index.idf[term_indices] * bag["factor"]) == pytest.approx(
            vector["values"]
        )
