import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    sample_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_by_key
from ticketlens.llm import jobs, language_id

# Synthetic languages with overlapping alphabets. Ten languages need more than one byte per cell.
LETTERS = "abcdefghijklmnopqrstuvwxyzäöüßжяю日本語"
ALPHABETS = {f"l{i}": LETTERS[3 * i : 3 * i + 7] for i in range(10)}
TRAINING_ROWS = [
    (i, generate_text(i, 400, ALPHABETS[lang]), lang)
    for lang in ALPHABETS
    for i in range(9)
]
UNKNOWN_LANGUAGE_TEXT = generate_text(1, 500, "αβγδεζηθικλμνξοπ")


@pytest.fixture(scope="module")
def filters(spark):
    return language_id.train_filters(create_documents_df(spark, TRAINING_ROWS))


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    predictions = collect_by_key(jobs.language_predictions(spark, medium_dir), "doc_id")
    is_correct = []
    for row in sample_rows(medium_dir):
        prediction = predictions.pop(row["doc_id"])
        assert prediction["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        assert 0 <= prediction["score"] <= 1
        if prediction["held_out"]:
            is_correct.append(prediction["lang_pred"] == row["lang"])
    assert not predictions
    assert np.mean(is_correct) >= 0.98


def test_prediction_uses_full_text_and_ignores_label(spark, filters):
    rows = [
        (i, generate_text(99, 30, alphabet), "l0")
        for i, alphabet in enumerate(ALPHABETS.values())
    ]
    rows.append(
        (
            10,
            f"{generate_text(1, 5_000, ALPHABETS['l0'])} {generate_text(1, 9_000, ALPHABETS['l5'])}",
        )
    )
    predictions_df = language_id.identify_languages(
        create_documents_df(spark, rows), filters
    ).orderBy("doc_id")
    assert [row.lang_pred for row in predictions_df.collect()] == [*ALPHABETS, "l5"]


def test_scores_correct_for_false_positives_in_saturated_filters(spark):
    saturated_filters = language_id.train_filters(
        create_documents_df(spark, TRAINING_ROWS[:18]), cells=2**12
    )
    noise = np.random.default_rng(0).random(saturated_filters.cells.shape) < 0.8
    saturated_filters = language_id.LanguageFilters(
        saturated_filters.languages, saturated_filters.cells | noise
    )
    unsaturated_lang = saturated_filters.languages[1]
    docs = create_documents_df(
        spark,
        [
            (1, UNKNOWN_LANGUAGE_TEXT),
            (2, generate_text(99, 500, ALPHABETS[unsaturated_lang])),
        ],
    )
    predictions = collect_by_key(
        language_id.identify_languages(docs, saturated_filters), "doc_id"
    )
    assert saturated_filters.false_positive_rates()[0] > 0.5
    assert predictions[1]["score"] < 0.2
    assert predictions[2]["lang_pred"] == unsaturated_lang


def test_drops_unknown_languages_and_texts_without_letters(spark, filters):
    rows = enumerate(
        [
            generate_text(99, 30, ALPHABETS["l3"]).upper(),
            UNKNOWN_LANGUAGE_TEXT,
            "12 + 3 \u0301",
            None,
        ]
    )
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    identified_df = language_id.drop_unidentified(docs, filters)
    assert identified_df.columns == docs.columns
    assert collect_sorted_tuples(identified_df, "doc_id", "score") == [(0, "score")]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    predictions_df = language_id.identify_languages(
        docs, language_id.train_filters(docs)
    )
    non_english_langs = {1: "und", 2: "und", 3: "und", 2**62: "de"}
    expected = [
        (row[0], non_english_langs.get(row[0], "en")) for row in make_edge_case_rows()
    ]
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred") == sort_rows(
        expected
    )


def test_language_is_undetermined_without_training_data(spark):
    untrained_filters = language_id.train_filters(create_documents_df(spark, []))
    docs = create_documents_df(spark, [(1, "words"), (2, "123")])
    predictions_df = language_id.identify_languages(docs, untrained_filters)
    assert (
        collect_sorted_tuples(predictions_df, "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_tuples(
        language_id.drop_unidentified(docs, untrained_filters), "doc_id"
    ) == [(1,)]
    assert (
        language_id.identify_languages(
            create_documents_df(spark, []), untrained_filters
        ).collect()
        == []
    )
