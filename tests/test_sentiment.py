"""Tests for the sentiment model: holdout metrics, convergence, scoring and word attribution."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import plain_text
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    create_df,
    latest_by_id,
    get_executed_plan,
    read_table,
    run_reference_sql,
    write_table,
)
from ticketlens.errors import NotEnoughExamples
from ticketlens.models import sentiment, softmax, word_attribution
from ticketlens.models.sentiment import SentimentModel
from ticketlens.models.tfidf import Vocabulary
from ticketlens.plans import sentiment as jobs
from ticketlens.plans.streams import stream_sentiment_scoring
from ticketlens.sources.workspace import Workspace

EXAMPLE_SCHEMA = "id long, cleaned_text string, label string"


def compute_expected_probabilities(
    model: SentimentModel, words: list[str]
) -> dict[str, float]:
    """Compute class probabilities from the model's parameters in pure Python."""
    term_counts = plain_text.terms(words)
    term_indices = {
        term: i for i, term in enumerate(model.vocabulary.terms) if term in term_counts
    }
    vector = plain_text.compute_tfidf_vector(
        words, {term: model.vocabulary.idf[i] for term, i in term_indices.items()}
    )
    dot_products = [
        sum(coefs[term_indices[term]] * vector[term] for term in vector)
        for coefs in model.slopes
    ]
    exp_logits = np.exp(np.add(dot_products, model.intercepts))
    return dict(zip(model.labels, exp_logits / exp_logits.sum()))


def assert_prediction_matches_model(model: SentimentModel, cleaned: str, row: dict):
    expected = (
        compute_expected_probabilities(model, plain_text.words(cleaned))
        if cleaned
        else {"neutral": 0.5}
    )
    assert row["sentiment_label"] == max(expected, key=expected.get)
    assert row["sentiment_score"] == pytest.approx(max(expected.values()))


def assert_valid_report(report: dict, label_counts: Counter):
    assert {label: row["examples"] for label, row in report.items()} == label_counts
    test_size = sum(row["support"] for row in report.values())
    assert sum(row["predicted"] for row in report.values()) == test_size
    for row in report.values():
        assert abs(row["support"] - row["examples"] / 5) < 1
        assert row["precision"] == row["correct"] / row["predicted"]
        assert row["recall"] == row["correct"] / row["support"] >= 0.6
        assert row["f1"] == pytest.approx(
            2 / (1 / row["precision"] + 1 / row["recall"])
        )
        assert (
            row["accuracy"]
            == sum(r["correct"] for r in report.values()) / test_size
            >= 0.7
        )


@pytest.fixture(scope="module", params=["planted_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory, data_dir) -> str:
    return str(tmp_path_factory.mktemp("sentiment"))


@pytest.fixture(scope="module")
def report(spark, data_dir, work_dir) -> dict:
    return collect_by_key(jobs.sentiment_train(spark, data_dir, work_dir), "label")


@pytest.fixture(scope="module")
def model(spark, work_dir, report) -> SentimentModel:
    return Workspace(spark, work_dir).models.load(sentiment.slot(), SentimentModel)


def test_holdout_metrics_with_labels_from_ratings(report, data_dir):
    assert_valid_report(
        report,
        Counter(row["label"] for row in plain_text.load_training_examples(data_dir)),
    )


def test_holdout_metrics_with_provided_labels(spark, data_dir):
    texts = plain_text.load_cleaned_tickets(data_dir)
    label_counts = Counter(
        row["sentiment_label"]
        for row in read_table(data_dir, "sentiment_labels")
        if texts.get(row["ticket_id"]) and row["sentiment_label"] in sentiment.LABELS
    )
    assert_valid_report(
        collect_by_key(jobs.sentiment_train_labelled(spark, data_dir), "label"),
        label_counts,
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_term_weights_converge_to_optimum(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    examples = plain_text.load_training_examples(input_dir)
    texts = [example["cleaned_text"] for example in examples]
    idf = {row["term"]: row["idf"] for row in plain_text.vocabulary(texts)}
    vectors = [
        plain_text.compute_tfidf_vector(plain_text.words(text), idf) for text in texts
    ]
    x = np.array([[*(vector.get(term, 0) for term in idf), 1] for vector in vectors])
    y_one_hot = np.array(
        [[e["label"] == label for label in sentiment.LABELS] for e in examples]
    )
    sample_weights = y_one_hot @ (len(x) / 3 / y_one_hot.sum(axis=0))

    rows = jobs.sentiment_term_weights(spark, input_dir).collect()
    fitted_weights = {(row.label, row.term): row.weight for row in rows}
    terms = [*idf, "(intercept)"]
    w = np.array(
        [
            [fitted_weights.pop((label, term)) for label in sentiment.LABELS]
            for term in terms
        ]
    )
    assert not fitted_weights
    assert w[-1].sum() == pytest.approx(0, abs=1e-9)

    exp_logits = np.exp(x @ w)
    probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    objective = (
        -sample_weights @ np.log(probabilities[y_one_hot]) + (w[:-1] ** 2).sum() / 2
    )
    gradient = x.T @ ((probabilities - y_one_hot) * sample_weights[:, None])
    gradient[:-1] += w[:-1]
    # With a curvature of at least 1, half the squared gradient norm bounds the optimality gap.
    assert (gradient**2).sum() / 2 < 1e-4 * objective


def test_predictions_match_saved_model_and_are_stored(spark, data_dir, work_dir, model):
    predictions = collect_by_key(jobs.sentiment_predict(spark, data_dir, work_dir))
    texts = plain_text.load_cleaned_tickets(data_dir)
    assert predictions.keys() == texts.keys()
    for key, row in predictions.items():
        assert_prediction_matches_model(model, texts[key], row)
    stored_df = Workspace(spark, work_dir).warehouse.tickets.read()
    assert (
        collect_by_key(stored_df.select("id", "sentiment_label", "sentiment_score"))
        == predictions
    )


def test_stream_without_saved_model_matches_batch_scores(spark, data_dir, model):
    scored = collect_dicts(stream_sentiment_scoring(spark, data_dir))
    versions = {
        (r["id"], r["fetched_at"]): r for r in read_table(data_dir, "ticket_updates")
    }
    assert sorted((row["id"], row["fetched_at"]) for row in scored) == sorted(versions)
    for row in scored:
        description = versions[row["id"], row["fetched_at"]]["description"]
        assert row["cleaned_text"] == plain_text.clean(description)
        assert_prediction_matches_model(model, row["cleaned_text"], row)


def test_messages_are_scored_and_more_negative_on_low_rated_tickets(
    spark, medium_dir, tmp_path
):
    outcomes = collect_by_key(
        jobs.conversation_analysis_run(spark, medium_dir, str(tmp_path)), "ticket_id"
    )
    workspace = Workspace(spark, tmp_path)
    model = workspace.models.load(sentiment.slot(), SentimentModel)
    messages = latest_by_id(medium_dir, "ticket_conversations")
    scored = collect_by_key(
        workspace.dataset("scored_messages", jobs.SCORED_MESSAGE_SCHEMA).read()
    )
    assert outcomes.keys() == {row["ticket_id"] for row in messages.values()}
    assert scored.keys() == {key for key, row in messages.items() if row["incoming"]}
    for key, row in scored.items():
        assert_prediction_matches_model(
            model, plain_text.clean(messages[key]["body_text"]), row
        )

    def compute_negative_rate(*ratings: int) -> float:
        tickets = run_reference_sql("merge_ratings", medium_dir)
        ids = {row["id"] for row in tickets if row["satisfaction_rating"] in ratings}
        rows = [outcomes[key] for key in ids & outcomes.keys()]
        return sum(r["negative_messages"] for r in rows) / sum(
            r["customer_messages"] for r in rows
        )

    assert compute_negative_rate(1, 2) > compute_negative_rate(4, 5)


def test_explanations_rank_discriminative_words_for_every_ticket(
    spark, data_dir, work_dir, model
):
    explanations = defaultdict(list)
    for row in collect_dicts(
        jobs.sentiment_word_explanations(spark, data_dir, work_dir)
    ):
        explanations[row["id"]].append(row)
    for key, text in plain_text.load_cleaned_tickets(data_dir).items():
        rows = sorted(
            explanations.get(key, []),
            key=lambda row: (-abs(row["weight"]), row["word"]),
        )
        words = set(plain_text.words(text))
        assert [row["position"] for row in rows] == list(
            range(1, min(len(words), 10) + 1)
        )
        assert len({row["word"] for row in rows} & words) == len(rows)

    doc_counts = Counter()
    for example in plain_text.load_training_examples(data_dir):
        for word in {None, *plain_text.words(example["cleaned_text"])}:
            doc_counts.update([(word, example["label"]), (word, "any")])

    def get_doc_freq(word: str, label: str) -> float:
        return doc_counts[word, label] / doc_counts[None, label]

    top_words = [
        max(rows, key=lambda row: row["weight"]) for rows in explanations.values()
    ]
    is_discriminative = [
        get_doc_freq(r["word"], r["sentiment_label"]) > get_doc_freq(r["word"], "any")
        for r in top_words
    ]
    assert np.mean(is_discriminative) > 0.85


def test_word_weights_match_least_squares_fit_on_perturbed_texts(spark, monkeypatch):
    monkeypatch.setattr(word_attribution, "_WORDS_AT_ONCE", 100)
    vocabulary = Vocabulary(
        ["bom", "nada bom", "loja", "bom bom"], [1.0, 2.0, 1.5, 1.2]
    )
    coefs = [[-2.0, 4.0, 0.1, -1.0], [2.0, -4.0, -0.1, 1.0]]
    model = SentimentModel(
        vocabulary, ["negative", "positive"], coefs, [0.2, -0.2], "pt"
    )
    words = "nada tao bom loja bom".split()
    texts_df = create_df(
        spark, "id long, cleaned_text string", [(1, " ".join(words)), (2, ""), (3, "a")]
    )
    explanations = collect_by_key(
        word_attribution.explain_words(model, texts_df), "word"
    )

    distinct_words = list(dict.fromkeys(words))
    masks = np.vstack(
        list(word_attribution._generate_word_masks(len(distinct_words), 1))
    )
    perturbed = [
        [word for word in words if mask[distinct_words.index(word)]] for mask in masks
    ]
    scores = [
        compute_expected_probabilities(model, sample)["positive"]
        for sample in perturbed
    ]
    expected_weights = np.linalg.lstsq(
        np.c_[masks, np.ones(len(masks))], scores, rcond=None
    )[0]
    assert [explanations[word]["weight"] for word in distinct_words] == pytest.approx(
        expected_weights[:-1], abs=1e-3
    )


def test_long_text_word_weights_match_full_least_squares_fit(spark):
    terms = [f"w{i}" for i in range(3_000)]
    rng = np.random.default_rng(0)
    coefs = rng.standard_t(3, len(terms))
    class_coefs = [(-coefs).tolist(), coefs.tolist()]
    model = SentimentModel(
        Vocabulary(terms, [1.0] * 3_000), ["no", "yes"], class_coefs, [0.0, 9.0], "pt"
    )
    texts_df = create_df(spark, "id long, cleaned_text string", [(1, " ".join(terms))])
    explanations = collect_by_key(
        word_attribution.explain_words(model, texts_df), "word"
    )

    masks = np.vstack(
        list(word_attribution._generate_word_masks(len(terms), len(terms)))
    )
    scores = 1 / (1 + np.exp(-9 - 2 * masks @ coefs / np.sqrt(masks.sum(axis=1))))
    x = masks - masks.mean(axis=0)
    expected_weights = np.linalg.solve(x.T @ x, x.T @ scores)
    expected = {
        terms[index]: expected_weights[index]
        for index in np.argsort(-np.abs(expected_weights))[:10]
    }
    assert len(masks) == 4 * len(terms)
    actual = {word: row["weight"] for word, row in explanations.items()}
    assert actual == pytest.approx(expected, rel=1e-3)


def test_batched_explanations_match_individual_explanations(spark):
    model = sentiment.train_fallback_model(spark)
    texts = [
        "quero cancelar o contrato",
        "adorei a loja ruim ruim",
        "prazo quero prazo cancelar",
    ]
    texts_df = create_df(spark, "id long, cleaned_text string", enumerate(texts))
    individual_dfs = [
        word_attribution.explain_words(model, texts_df.filter(f"id = {n}"))
        for n in range(3)
    ]
    batched_df = word_attribution.explain_words(model, texts_df)
    assert_same_rows(
        collect_dicts(batched_df),
        [row for df in individual_dfs for row in collect_dicts(df)],
    )


def test_attribution_counts_bigrams_across_long_gaps_and_tokenizes_once(
    spark, monkeypatch
):
    vocabulary = Vocabulary(
        ["bom", "nada bom", "tao tao", "bom nada"], [1.0, 2.0, 1.5, 1.2]
    )
    coefs = [[-2.0, 4.0, 0.1, -1.0], [2.0, -4.0, -0.1, 1.0]]
    model = SentimentModel(
        vocabulary, ["negative", "positive"], coefs, [0.2, -0.2], "pt"
    )
    words = ["nada", *["tao"] * 40, "bom", "nada", "bom"]
    distinct_words = ["nada", "tao", "bom"]
    texts_df = create_df(spark, "id long, cleaned_text string", [(1, " ".join(words))])

    masks = np.vstack(
        list(word_attribution._generate_word_masks(len(distinct_words), 1))
    )
    perturbed = [
        [word for word in words if mask[distinct_words.index(word)]] for mask in masks
    ]
    scores = [
        compute_expected_probabilities(model, sample)["negative"]
        for sample in perturbed
    ]
    x = masks - masks.mean(0)
    expected_weights = np.linalg.solve(
        x.T @ x + word_attribution._RIDGE * np.eye(3), x.T @ scores
    )
    for max_words in (3, 2):
        monkeypatch.setattr(word_attribution, "_MOST_WORDS_IN_MATRIX", max_words)
        result = word_attribution.explain_words(model, texts_df)
        assert (
            "zip_with" not in get_executed_plan(result)
            and get_executed_plan(result).count("regexp_extract") == 1
        )
        explanations = collect_by_key(result, "word")
        assert [
            explanations[word]["weight"] for word in distinct_words
        ] == pytest.approx(expected_weights, abs=1e-9)


def test_scoring_does_not_materialize_bigrams_or_form_them_across_rows(spark):
    vocabulary = Vocabulary(
        ["bom", "nada bom", "loja", "bom bom"], [1.0, 2.0, 1.5, 1.2]
    )
    coefs = [[-2.0, 4.0, 0.1, -1.0], [2.0, -4.0, -0.1, 1.0]]
    model = SentimentModel(
        vocabulary, ["negative", "positive"], coefs, [0.2, -0.2], "pt"
    )
    texts = ["loja nada", "Bom bom bom", None, "nada de bom", "", "a", "nada tao bom"]
    texts_df = create_df(spark, "id long, cleaned_text string", enumerate(texts))
    result = model.predict(texts_df.coalesce(1))
    assert "zip_with" not in get_executed_plan(result)
    scored = collect_by_key(result)
    for key, text in enumerate(texts):
        assert_prediction_matches_model(model, text, scored[key])


def test_unrated_tickets_use_fallback_model(spark, tmp_path):
    texts = ["ADOREI, excelente", "quero cancelar, ruim", "qual o prazo da fatura", ""]
    rows = [(key, text, None) for key, text in enumerate(texts)]
    tickets_df = create_df(
        spark, "id long, cleaned_text string, satisfaction_rating double", rows
    )
    store = Workspace(spark, tmp_path).models
    scored = collect_by_key(
        sentiment.load_or_train(store, tickets_df).predict(tickets_df)
    )
    labels = [scored[key]["sentiment_label"] for key in range(4)]
    assert labels == ["positive", "negative", "neutral", "neutral"]
    assert not store.actions


def test_fallback_model_scores_edge_case_tickets(spark, awkward_dir):
    scored = collect_by_key(jobs.sentiment_default_model(spark, awkward_dir))
    model = sentiment.train_fallback_model(spark)
    texts = plain_text.load_cleaned_tickets(awkward_dir)
    assert scored.keys() == texts.keys()
    for key, row in scored.items():
        assert_prediction_matches_model(model, texts[key], row)


def test_training_without_shared_terms_gives_uniform_probabilities(spark):
    examples_df = create_df(
        spark, EXAMPLE_SCHEMA, [(1, "sim", "positive"), (2, "nunca", "negative")]
    )
    model = sentiment.fit(examples_df, {"positive": 1, "negative": 1})
    assert [
        row["sentiment_score"] for row in collect_dicts(model.predict(examples_df))
    ] == [0.5, 0.5]
    explanations = collect_dicts(word_attribution.explain_words(model, examples_df))
    assert [row["weight"] for row in explanations] == [0, 0]


def test_training_raises_and_term_weights_are_empty_without_ratings(spark, tmp_path):
    write_table(tmp_path, "tickets", [{"id": 1, "description": "sem nota nenhuma"}])
    write_table(tmp_path, "satisfaction_ratings", [])
    with pytest.raises(NotEnoughExamples, match="there are none"):
        jobs.sentiment_train(spark, str(tmp_path))
    assert jobs.sentiment_term_weights(spark, str(tmp_path)).isEmpty()


def test_training_with_single_label_raises(spark):
    split = sentiment.split_examples(
        create_df(spark, EXAMPLE_SCHEMA, [(1, "sim", "positive")])
    )
    with pytest.raises(NotEnoughExamples, match="only 'positive'"):
        sentiment.train(split)


def test_fit_is_independent_of_block_size_and_partitioning(
    spark, awkward_dir, monkeypatch
):
    rows = [
        tuple(example.values())
        for example in plain_text.load_training_examples(awkward_dir)
    ]
    examples_df = create_df(spark, EXAMPLE_SCHEMA, rows)
    label_counts = Counter(label for *_, label in rows)
    baseline_model = sentiment.fit(examples_df.coalesce(1), label_counts)
    monkeypatch.setattr(softmax, "_BLOCK_ROWS", 7)
    monkeypatch.setattr(softmax, "_RESULTS_PER_MERGE", 3)
    repartitioned_model = sentiment.fit(examples_df.repartition(6), label_counts)
    assert repartitioned_model.vocabulary == baseline_model.vocabulary
    assert np.allclose(
        repartitioned_model.slopes, baseline_model.slopes, rtol=0, atol=1e-10
    )
