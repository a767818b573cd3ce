"""End-to-end tests for analysis runs and the model store."""

import json
from pathlib import Path

import pytest

from tests.support import collect_dicts, read_table, run_reference_sql, write_table
from ticketlens.errors import MissingDataset
from ticketlens.models.sentiment import LABELS
from ticketlens.plans import analysis
from ticketlens.plans.customers import customer_scores_from_text


def get_reference_metrics(data_dir) -> dict[str, float]:
    return {
        r["metric_name"]: r["metric_value"]
        for r in run_reference_sql("kpi_snapshot_append", data_dir)
    }


def list_saved_model_tasks(work_dir) -> list[str]:
    metadata_paths = Path(work_dir).glob("models/*/*/slot.json")
    return sorted(json.loads(path.read_text())["task"] for path in metadata_paths)


def test_run_continues_without_ratings_or_models(spark, tmp_path, caplog):
    tickets = [
        {
            "id": 1,
            "status": 2,
            "satisfaction_rating": "4",
            "sentiment_label": "negative",
        }
    ]
    (tmp_path / "tickets.json").write_text(json.dumps(tickets, indent=2))
    # Deliberately truncated JSON.
    (tmp_path / "ratings.json").write_text('[{"id": 1, "ticket_id"')
    paths = {
        f"{name}_path": str(tmp_path / f"{name}.json")
        for name in ("tickets", "ratings")
    }
    (row,) = collect_dicts(analysis.process_enriched_run(spark, str(tmp_path), **paths))
    assert (row["status_name"], row["csat"], row["ces"], row["negative"]) == (
        "Open",
        4,
        None,
        1,
    )
    assert (
        "churn stage failed" in caplog.text
        and "satisfaction stage failed" in caplog.text
    )


def test_run_raises_when_tickets_are_missing(spark, tmp_path):
    with pytest.raises(MissingDataset, match="enriched_tickets"):
        analysis.process_enriched_run(spark, str(tmp_path))


@pytest.mark.slow
def test_loaded_models_match_trained_model_scores(spark, awkward_dir):
    runs = collect_dicts(analysis.models_load_or_train(spark, awkward_dir))
    report = {(row["run_no"], row["model"]): row for row in runs}
    ticket_count = len(run_reference_sql("merge_ratings", awkward_dir))
    customer_count = len(run_reference_sql("churn_target", awkward_dir))
    assert len(runs) == 6
    for model, expected_count in [
        ("sentiment", ticket_count),
        ("churn", customer_count),
        ("satisfaction", customer_count),
    ]:
        first_run = report[1, model]
        second_run = report[2, model]
        assert (first_run["action"], second_run["action"]) == ("trained", "loaded")
        assert first_run["rows_scored"] == second_run["rows_scored"] == expected_count
        assert first_run["rows_changed"] == second_run["rows_changed"] == 0
        assert first_run["mean_score"] == pytest.approx(second_run["mean_score"])
