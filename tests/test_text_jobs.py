"""Compare the text jobs with Python reference implementations on sample and edge-case data."""

import pytest

from tests import plain_text
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    latest_by_id,
    run_reference_sql,
)
from ticketlens.functions.text import SPECIFIC_FIRST_ORDER, STANDARD_ORDER
from ticketlens.plans import loading, sentiment, text


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_mask_pii(spark, data_dir):
    expected = [
        {"id": key, "masked_text": plain_text.mask(row["description"])[0]}
        for key, row in latest_by_id(data_dir, "tickets").items()
    ]
    assert_same_rows(collect_dicts(text.mask_pii(spark, data_dir)), expected)


def test_clean_text(spark, data_dir):
    cleaned = dict(text.clean_text(spark, data_dir).collect())
    assert cleaned == plain_text.load_cleaned_tickets(data_dir)


def test_clean_plain_text(spark, data_dir):
    details = latest_by_id(data_dir, "ticket_details")
    expected = []
    for key, ticket in latest_by_id(data_dir, "tickets").items():
        candidates = [
            ("plain", details.get(key, {}).get("description_text")),
            ("html", details.get(key, {}).get("description")),
            ("html", ticket["description"]),
            ("none", ""),
        ]
        source, raw_text = next(
            candidate for candidate in candidates if candidate[1] is not None
        )
        cleaned = plain_text.clean(raw_text, strip_marks=True)
        expected.append({"id": key, "source": source, "cleaned_text": cleaned})
    assert_same_rows(collect_dicts(text.clean_plain_text(spark, data_dir)), expected)


def test_mask_conversations(spark, data_dir, tmp_path):
    expected = []
    for key, row in latest_by_id(data_dir, "ticket_conversations").items():
        masked, pii_counts = plain_text.mask(row["body_text"], SPECIFIC_FIRST_ORDER)
        expected.append((key, row["ticket_id"], masked, pii_counts.total()))
    result = text.mask_conversations(spark, data_dir, str(tmp_path))
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    assert "body_text" not in spark.read.parquet(*result.inputFiles()).columns


def test_pii_audit(spark, data_dir):
    table_by_column = {
        "subject": "tickets",
        "description": "tickets",
        "body_text": "ticket_conversations",
        "feedback": "satisfaction_ratings",
    }
    expected = []
    for column, table in table_by_column.items():
        texts = [row[column] for row in latest_by_id(data_dir, table).values()]
        pii_counts = [plain_text.mask(value)[1] for value in texts if value is not None]
        for pii_type in STANDARD_ORDER:
            matches = [counts[pii_type] for counts in pii_counts]
            expected.append(
                (
                    column,
                    pii_type,
                    len(pii_counts),
                    sum(map(bool, matches)),
                    sum(matches),
                )
            )
    assert sorted(map(tuple, text.pii_audit(spark, data_dir).collect())) == sorted(
        expected
    )


def test_ticket_terms(spark, data_dir):
    expected = [
        {"id": key, "term": term, "occurrences": count}
        for key, cleaned in plain_text.load_cleaned_tickets(data_dir).items()
        for term, count in plain_text.terms(plain_text.words(cleaned)).items()
    ]
    assert_same_rows(collect_dicts(text.ticket_terms(spark, data_dir)), expected)


@pytest.mark.parametrize("size", [5000, 90])
def test_tfidf_vocabulary(spark, data_dir, size):
    texts = [row["cleaned_text"] for row in plain_text.load_training_examples(data_dir)]
    result = text.tfidf_vocabulary(spark, data_dir, max_terms=size)
    assert_same_rows(collect_dicts(result), plain_text.vocabulary(texts, size))


def test_tfidf_weights(spark, data_dir):
    texts = [row["cleaned_text"] for row in plain_text.load_training_examples(data_dir)]
    idf = {row["term"]: row["idf"] for row in plain_text.vocabulary(texts)}
    expected = [
        {"id": key, "term": term, "weight": weight}
        for key, cleaned in plain_text.load_cleaned_tickets(data_dir).items()
        for term, weight in plain_text.compute_tfidf_vector(
            plain_text.words(cleaned), idf
        ).items()
    ]
    assert_same_rows(collect_dicts(text.tfidf_weights(spark, data_dir)), expected)


def test_sentiment_training_set(spark, data_dir):
    result = sentiment.sentiment_training_set(spark, data_dir)
    assert_same_rows(collect_dicts(result), plain_text.load_training_examples(data_dir))


def test_training_set_from_text(spark, data_dir):
    texts = plain_text.load_cleaned_tickets(data_dir)
    expected = []
    for key, ticket in latest_by_id(data_dir, "tickets").items():
        if ticket["satisfaction_rating"] is not None and len(texts[key]) > 10:
            rating_text = f"<{ticket['satisfaction_rating'].lower()}>"
            keywords = {
                "positive": ["good", "satisfied", "<5>"],
                "negative": ["bad", "<1>"],
            }
            matching_labels = (
                label
                for label, words in keywords.items()
                if any(w in rating_text for w in words)
            )
            label = next(matching_labels, "neutral")
            expected.append({"id": key, "cleaned_text": texts[key], "label": label})
    assert_same_rows(
        collect_dicts(sentiment.training_set_from_text(spark, data_dir)), expected
    )


def test_etl_load(spark, data_dir):
    stored = collect_by_key(loading.etl_load(spark, data_dir))
    normalized_dates = {
        row["id"]: row for row in run_reference_sql("normalize_dates", data_dir)
    }
    ratings = {row["id"]: row for row in run_reference_sql("merge_ratings", data_dir)}
    status_names = {
        row["status"]: row["status_name"]
        for row in run_reference_sql("status_distribution", data_dir)
    }
    tickets = latest_by_id(data_dir, "tickets")
    assert stored.keys() == tickets.keys()
    for key, ticket in tickets.items():
        tags, fields = ticket["tags"], ticket["custom_fields"]
        expected = ticket | normalized_dates[key] | ratings[key]
        expected["status_name"] = status_names[ticket["status"]]
        expected["cleaned_text"] = plain_text.clean(ticket["description"])
        expected["tags"] = (
            None if tags is None else ", ".join(t for t in tags if t is not None)
        )
        expected["custom_fields"] = None if fields is None else sorted(fields)
        assert stored[key] == {column: expected[column] for column in stored[key]}
