"""Test that each model variant has its own slot and only missing or corrupt models are retrained."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import UnknownException

from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    run_reference_sql,
)
from ticketlens.errors import ModelUnavailable, ModelMismatch
from ticketlens.models import churn, sentiment
from ticketlens.models.sentiment import SentimentModel
from ticketlens.models.tfidf import Vocabulary
from ticketlens.models.trees import RANDOM_FOREST, TreeModel, TreeSettings
from ticketlens.plans import analysis, comparison, customers
from ticketlens.plans import sentiment as sentiment_jobs
from ticketlens.plans.inputs import current_tickets
from ticketlens.sources.workspace import Workspace

SENTIMENT_MODEL = SentimentModel(
    Vocabulary(["bom"], [1.5]), ["yes", "no"], [[0.1], [-0.1]], [0.0, 0.0], "pt"
)


@pytest.fixture
def store(spark, tmp_path):
    return Workspace(spark, tmp_path).models


def test_missing_or_corrupt_model_requires_retraining(store, tmp_path):
    slot = sentiment.slot("mood")
    with pytest.raises(ModelUnavailable, match="No mood model"):
        store.load(slot, SentimentModel)
    store.save(slot, SENTIMENT_MODEL)

    # Intentionally corrupt the saved model.
    (model_file,) = tmp_path.glob("models/mood/*/model.json")
    model_file.write_text("{")
    with pytest.raises(ModelUnavailable, match="damaged"):
        store.load(slot, SentimentModel)
    store.load_or_train(slot, SentimentModel, lambda: SENTIMENT_MODEL)
    assert store.actions == {"sentiment": "trained"}
    assert store.load(slot, SentimentModel) == SENTIMENT_MODEL


@pytest.mark.parametrize("part", ["stages/*/data/*.parquet", "metadata/part-*"])
def test_corrupt_tree_model_raises_model_unavailable(spark, store, tmp_path, part):
    train_df = spark.range(9).selectExpr(
        "id AS requester_id", "id AS x", "double(id) AS target"
    )
    stages = [TreeSettings(RANDOM_FOREST, trees=1, max_depth=1).regressor()]
    store.save(churn.slot(), TreeModel.fit(train_df, 9, ["x"], stages, RANDOM_FOREST))
    # Corrupt the model files and delete their .crc files so checksum validation cannot detect it.
    for model_file in tmp_path.glob(f"models/*/*/pipeline/{part}"):
        model_file.write_text("nothing of any use")
        model_file.with_name(f".{model_file.name}.crc").unlink()
    with pytest.raises(ModelUnavailable, match="damaged"):
        store.load(churn.slot(), TreeModel)


def test_load_timeout_propagates_without_retraining(store, monkeypatch):
    def raise_timeout(*_):
        raise UnknownException("java.net.SocketTimeoutException: made up for the test")

    store.save(sentiment.slot(), SENTIMENT_MODEL)
    monkeypatch.setattr(SentimentModel, "load", raise_timeout)
    with pytest.raises(UnknownException, match="Timeout"):
        store.load_or_train(
            sentiment.slot(), SentimentModel, lambda: pytest.fail("retrained")
        )


def test_slots_are_isolated_and_reject_mismatched_models(store):
    slots = [
        sentiment.slot(),
        sentiment.slot(None, "en"),
        sentiment.slot("own", "pt", "other"),
    ]
    for index, slot in enumerate(slots):
        store.save(slot, replace(SENTIMENT_MODEL, intercepts=[index, 0.0]))
    assert [store.load(slot, SentimentModel).intercepts[0] for slot in slots] == [
        0,
        1,
        2,
    ]
    assert store.load(sentiment.slot("own"), SentimentModel).intercepts[0] == 2
    for mismatched_slot in (sentiment.slot("own", "en"), churn.slot("own")):
        with pytest.raises(ModelMismatch, match="own holds"):
            store.load_or_train(
                mismatched_slot, SentimentModel, lambda: pytest.fail("retrained")
            )


@pytest.mark.slow
def test_jobs_in_shared_workspace_use_their_own_models(spark, planted_dir, tmp_path):
    def collect_predictions(job, *work_dir):
        return collect_dicts(job(spark, planted_dir, *work_dir))

    analysis.full_analysis_run(spark, planted_dir, str(tmp_path))
    text_predictions = collect_predictions(
        customers.customer_scores_from_text, str(tmp_path)
    )
    rating_predictions = collect_predictions(
        sentiment_jobs.sentiment_predict, str(tmp_path)
    )
    customers.churn_boosted(spark, planted_dir, str(tmp_path))
    customers.satisfaction_boosted(spark, planted_dir, str(tmp_path))
    sentiment_jobs.sentiment_train_labelled(spark, planted_dir, str(tmp_path))

    for job in (customers.churn_predict, customers.satisfaction_predict):
        assert_same_rows(
            collect_predictions(job, str(tmp_path)), collect_predictions(job)
        )
    assert_same_rows(
        collect_predictions(sentiment_jobs.sentiment_predict, str(tmp_path)),
        rating_predictions,
    )
    assert_same_rows(
        collect_predictions(customers.customer_scores_from_text, str(tmp_path)),
        text_predictions,
    )


@pytest.mark.slow
def test_candidate_models_are_evaluated_on_same_test_set(spark, medium_dir, tmp_path):
    results = collect_by_key(
        comparison.model_comparison_run(spark, medium_dir, str(tmp_path)), "model_name"
    )
    assert tuple(results) == comparison.MODEL_NAMES
    for task, min_quality in (
        ("churn", 0.58),
        ("satisfaction", 0.8),
        ("sentiment", 0.55),
    ):
        first, second = (row for row in results.values() if row["task"] == task)
        assert first["test_rows"] == second["test_rows"] > 0
        assert min(first["quality"], second["quality"]) > min_quality
        assert first["best"] != second["best"] == (second["quality"] > first["quality"])
    targets = [
        row["satisfaction"]
        for row in run_reference_sql("satisfaction_target", medium_dir)
    ]
    assert results["satisfaction_boosted"]["examples"] == sum(
        t is not None for t in targets
    )
    labelled_df = sentiment.labelled_examples(
        current_tickets(spark, medium_dir, labelled=True)
    )
    test_by_id = collect_by_key(sentiment.split_examples(labelled_df).held_out())
    train_by_id = collect_by_key(
        sentiment_jobs.stratified_split(spark, medium_dir).filter("split = 'train'")
    )
    assert (
        results["sentiment_train"]["test_rows"]
        == len(test_by_id.keys() - train_by_id)
        < len(test_by_id)
    )
    standalone_metrics = customers.churn_train(
        spark, medium_dir, model_type="gradient_boosting"
    ).first()
    assert results["churn_boosted"]["quality"] == pytest.approx(standalone_metrics.auc)

    (slot_file,) = tmp_path.glob("models/sentiment_train_labelled/*/slot.json")
    assert json.loads(slot_file.read_text())["label_source"] == "given_labels"
    actual_df = customers.churn_predict(
        spark, medium_dir, str(tmp_path), model_name="churn_boosted"
    )
    expected_df = customers.churn_boosted(spark, medium_dir).select(actual_df.columns)
    assert_same_rows(collect_dicts(actual_df), collect_dicts(expected_df))
