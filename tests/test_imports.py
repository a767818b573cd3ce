"""Test importing JSON files written by pandas. All records are synthetic."""

import json
from decimal import Decimal

import pandas as pd
import pytest

from tests.support import assert_same_rows, collect_dicts
from ticketlens.errors import MissingDataset, UnreadableFile
from ticketlens.plans import analysis
from ticketlens.plans.imports import import_exports
from ticketlens.sources.raw import RawTables
from ticketlens.sources.workspace import Workspace

CONTACTS_JSON = """[
  {"id": 1, "name": "\\ud83d\\ude00a", "company_id": 9223372036854775807.0, "tags": ["a", null]},
  {"id": 1, "name": "", "company_id": 9007199254740993.0, "tags": [], "custom_fields": {"a": null}},
  {"id": 2, "name": null, "company_id": null, "tags": null}
]"""


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    (export_dir / "agents").mkdir(parents=True)
    (export_dir / "agents/a.json").write_text('[{"id": -4.0, "available": true}]')
    (export_dir / "agents/b.json").write_text('{"id": 1e1, "available": false}\n')
    (export_dir / "contacts.json").write_text(CONTACTS_JSON)
    (export_dir / "saved_tickets.json").write_text("[]")
    (export_dir / "satisfaction_ratings.json").write_text("[]")
    return export_dir


def test_imports_exports_as_typed_tables_without_precision_loss(
    spark, exports, tmp_path
):
    report_df = import_exports(spark, exports, tmp_path / "work")
    totals = {row[:2]: row[2:] for row in report_df.collect()}
    assert len(totals) == 45
    assert totals["contacts", "company_id"] == (3, 2, Decimal(2**63 - 1 + 2**53 + 1))
    assert totals["contacts", "name"] == totals["contacts", "tags"] == (3, 2, 2)
    assert totals["contacts", "custom_fields"] == (3, 1, 1)
    assert (totals["agents", "id"], totals["agents", "available"]) == (
        (2, 2, 6),
        (2, 2, 1),
    )
    assert totals["saved_tickets", "conversations"] == (0, 0, 0)

    (commit,) = Workspace(spark, tmp_path / "work").imported_tables.live()
    contacts_df = RawTables(spark, commit.path).rows("contacts").orderBy("company_id")
    assert [
        tuple(row) for row in contacts_df.select("company_id", "name", "tags").collect()
    ] == [
        (None, None, None),
        (2**53 + 1, "", []),
        (2**63 - 1, "\U0001f600a", ["a", None]),
    ]


@pytest.mark.parametrize(
    "broken",
    ['[{"id": 1}, {"id"', '[{"id": 1.5}]', '[{"id": 9223372036854775808.0}]', "[7]"],
)
def test_unreadable_file_is_reported_and_previous_import_is_preserved(
    spark, exports, tmp_path, broken
):
    import_exports(spark, exports, tmp_path / "work")
    (exports / "agents/broken.json").write_text(broken)
    with pytest.raises(UnreadableFile, match="agents/broken.json is not"):
        import_exports(spark, exports, tmp_path / "work")
    assert [
        c.number for c in Workspace(spark, tmp_path / "work").imported_tables.live()
    ] == [1]


def test_missing_export_raises_error(spark, tmp_path):
    with pytest.raises(MissingDataset, match="saved_tickets"):
        import_exports(spark, tmp_path)


def test_pandas_json_and_typed_json_produce_same_results(spark, tmp_path):
    base_ticket = {"sentiment_label": "neutral", "requester_id": 5000000123}
    tables = {
        "tickets": [
            {**base_ticket, "id": 1, "status": 2, "responder_id": None},
            {**base_ticket, "id": 2, "status": None, "responder_id": 7},
        ],
        "ratings": [
            {
                "id": 1,
                "ticket_id": 1,
                "agent_id": None,
                "ratings": {"default_question": 103},
            },
            {
                "id": 2,
                "ticket_id": None,
                "agent_id": 7,
                "ratings": {"default_question": -103},
            },
        ],
    }

    def run_analysis(prefix: str, serialize) -> list[dict]:
        for name, rows in tables.items():
            (tmp_path / f"{prefix}_{name}.json").write_text(serialize(rows))
        paths = {
            f"{name}_path": str(tmp_path / f"{prefix}_{name}.json") for name in tables
        }
        return collect_dicts(
            analysis.process_enriched_run(spark, str(tmp_path), **paths)
        )

    pandas_results = run_analysis(
        "pandas", lambda rows: pd.DataFrame(rows).to_json(orient="records", indent=2)
    )
    assert "7.0" in (tmp_path / "pandas_ratings.json").read_text()
    assert {(row["rated"], row["csat"]) for row in pandas_results} == {(1, 5)}
    assert_same_rows(pandas_results, run_analysis("typed", json.dumps))
