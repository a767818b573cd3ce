"""Test column functions against hand-computed values. All personal data is synthetic."""

from datetime import UTC, date, datetime
from functools import partial

import pytest

from tests.support import evaluate
from ticketlens.functions import codes, ratings, requests, tags, terms, text, times


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string"):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, list(cases), input_type))) == cases
    )


def test_parses_timestamp_strings(spark):
    noon = datetime(2024, 3, 5, 12, tzinfo=UTC)
    cases = {
        "2024-03-05T12:00:00Z": noon,
        "  2024-03-05 12:00:00 ": noon,
        "2024-03-05T09:00:00-03:00": noon,
        "2024-03-05T17:30:00+05:30": noon,
        "2024-03-05T12:00:00.25": noon.replace(microsecond=250_000),
        "2024-03-05": noon.replace(hour=0),
    }
    invalid = [
        None,
        "",
        "2024",
        "2023-02-29",
        "2024-03-05T12:00",
        "2024-03-05T24:00:00",
    ]
    assert_maps(spark, times.parse_instant, cases | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    "given",
    [
        "2024-10-01",
        date(2024, 10, 1),
        datetime(2024, 10, 1),
        "2024-09-30T21:00:00-03:00",
    ],
)
def test_timestamp_literal_defaults_to_utc(spark, given):
    actual = evaluate(spark, lambda _: times.timestamp_literal(given), [None])
    assert actual == [datetime(2024, 10, 1, tzinfo=UTC)]


def test_masks_pii_in_default_order(spark):
    cases = {
        None: "",
        "fale com ana.lima@example.com.": "fale com [EMAIL].",
        "+55 (11) 90000-0001": "[PHONE]",
        "000.000.001-91 e 00.000.000/0001-91": "[CPF] e [CNPJ]",
        "4000 0000 0000 0002": "[PHONE] [PHONE]",
        "2023 2024": "[PHONE]",
        "pedido 123456": "pedido 123456",
    }
    assert_maps(spark, text.mask_pii, cases)


def test_masks_pii_in_specific_first_order(spark):
    cases = {
        "0" * 16: "[CARD]",
        "0" * 14: "[CNPJ]",
        "0" * 11: "[CPF]",
        "0" * 8: "[PHONE]",
    }
    assert_maps(spark, partial(text.mask_pii, order=text.SPECIFIC_FIRST_ORDER), cases)


def test_cleans_text(spark):
    cases = {
        None: "",
        "Não!": "Na o!",
        "<div>ﬁm\t\n２</div> \U0001f600": "div fim 2 div",
        "veja https://example.com/a#b": "veja [URL] b",
        "palavra " * 20_000 + "ana@example.com": "palavra " * 20_000 + "[EMAIL]",
    }
    assert_maps(spark, text.clean_text, cases)
    assert_maps(
        spark, partial(text.clean_text, strip_marks=True), {"Não, ação": "Nao, acao"}
    )


def test_removes_stop_words_by_language(spark):
    sentence = "The LAMP de casa is a mess"
    assert_maps(
        spark, terms.words, {sentence: ["the", "lamp", "casa", "is", "mess"], None: []}
    )
    tokenize_english = partial(terms.words, language="en")
    assert_maps(spark, tokenize_english, {sentence: ["lamp", "de", "casa", "mess"]})
    with pytest.raises(ValueError, match="language"):
        terms.words("text", "xx")


def test_maps_between_status_codes_and_names(spark):
    names = {5: "Closed", 9: "Unknown (9)", None: "Unknown (null)"}
    assert_maps(spark, codes.status_name, names, "int")
    assert_maps(
        spark, codes.status_code, {"Closed": 5, "closed": None, "Unknown (9)": None}
    )


def test_maps_rating_codes_to_labels_and_scores(spark):
    assert_maps(
        spark,
        codes.rating_label,
        {3: "Unhappy", 999: "Unknown (999)", None: None},
        "int",
    )
    assert_maps(
        spark, codes.rating_score, {102: 5, -102: 1, 1: 4, 999: None, None: None}, "int"
    )


@pytest.mark.parametrize(
    "rule, praise, complaint",
    [
        (ratings.text_score, 5, 1),
        (ratings.text_promoter_class, "promoter", "detractor"),
        (ratings.text_sentiment, "positive", "negative"),
    ],
)
def test_negation_is_detected_only_in_strict_mode(spark, rule, praise, complaint):
    assert_maps(
        spark, rule, {"Dissatisfied": praise, "not good": praise, "BAD": complaint}
    )
    strict_cases = {
        "Dissatisfied": complaint,
        "not good": complaint,
        "Good": praise,
        None: None,
    }
    assert_maps(spark, partial(rule, strict=True), strict_cases)


def test_tags_are_split_and_trimmed(spark):
    assert_maps(
        spark, tags.split_tags, {" a b ,, c\t, ": ["a b", "c"], "": [], None: None}
    )


def test_parses_quota_headers(spark):
    cases = {" +12 ": 12, "-1": -1, "399.0": None, "": None, "9" * 20: None, None: None}
    assert_maps(spark, requests.quota_header, cases)
