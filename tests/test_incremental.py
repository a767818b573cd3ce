"""Test incremental ingestion of API pages and updates into stored tickets. All rows are synthetic."""

import json

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    latest_by_id,
    make_timestamp,
    read_table,
    run_reference_sql,
    write_table,
)
from tests.test_random_texts import plain_instant
from ticketlens.operators.preparation import prepare_tickets
from ticketlens.plans.analysis import incremental_analysis_run
from ticketlens.plans.stages import store_with_sentiment
from ticketlens.sources.workspace import Workspace

MARCH, APRIL = "2024-03-01", "2024-04-01"


def make_ticket_version(key, subject, updated_at=MARCH, fetched=0, **extra_fields):
    timestamps = {"updated_at": updated_at, "fetched_at": make_timestamp(fetched)}
    return {"id": key, "subject": subject, **timestamps, **extra_fields}


def make_api_page(page_id, *versions):
    body = json.dumps(
        [{k: v for k, v in row.items() if k != "fetched_at"} for row in versions]
    )
    return {
        "page_id": page_id,
        "http_status": 200,
        "body": body,
        "fetched_at": make_timestamp(),
    }


def test_latest_version_is_enriched_stored_and_included_in_kpis(spark, tmp_path):
    resolved = {"status": 4, "created_at": "2024-03-31T12:00:00Z", "tags": "a,b"}
    tables = {
        "tickets": [
            make_ticket_version(key, "landed", priority=1) for key in range(1, 6)
        ],
        "ticket_updates": [
            make_ticket_version(1, "stale", "never", fetched=9),
            make_ticket_version(2, "update"),
            make_ticket_version(3, "older", fetched=9),
        ],
        "ticket_pages": [
            make_api_page(
                8,
                make_ticket_version(2, "tied"),
                make_ticket_version(3, "newer", APRIL, **resolved),
                make_ticket_version(4, "8/3"),
            ),
            make_api_page(
                9,
                make_ticket_version(4, "9/1"),
                make_ticket_version(4, "9/2"),
                make_ticket_version("x", "bad"),
                make_ticket_version(6, "new"),
            ),
        ],
        "ticket_details": [
            {
                "id": 6,
                "description": "de ana@example.com",
                "fetched_at": make_timestamp(),
            }
        ],
        "satisfaction_ratings": [
            {"id": 1, "ticket_id": 6, "ratings": {"default_question": 101}}
        ],
    }
    for table, rows in tables.items():
        write_table(tmp_path, table, rows)
    tickets_by_id = collect_by_key(
        incremental_analysis_run(spark, str(tmp_path), str(tmp_path / "work"))
    )

    assert {
        key: (r["source"], r["subject"], r["priority"])
        for key, r in tickets_by_id.items()
    } == {
        1: ("landed", "landed", 1),
        2: ("update", "update", None),
        3: ("page", "newer", None),
        4: ("page", "9/2", None),
        5: ("landed", "landed", 1),
        6: ("page", "new", None),
    }
    assert (tickets_by_id[3]["status_name"], tickets_by_id[3]["tags"]) == (
        "Resolved",
        "a,b",
    )
    assert (
        tickets_by_id[6]["cleaned_text"],
        tickets_by_id[6]["satisfaction_rating"],
    ) == ("de [EMAIL]", 4)
    assert (
        tickets_by_id[1]["sentiment_label"],
        tickets_by_id[1]["sentiment_score"],
    ) == ("neutral", 0.5)
    expected_kpis = {
        "csat": 4,
        "nps": 100,
        "ces": None,
        "sla_compliance": 100,
        "avg_response_time": 12,
    }
    assert all(expected_kpis.items() <= row.items() for row in tickets_by_id.values())

    workspace = Workspace(spark, tmp_path / "work")
    (quarantined_row,) = (
        workspace.quarantine.read().select("position", "problem", "raw_text").collect()
    )
    assert tuple(quarantined_row) == (3, "bad_id", tables["ticket_pages"][1]["body"])
    assert {r["date"] for r in collect_dicts(workspace.warehouse.metrics.read())} == {
        make_timestamp(31 * 86400)
    }


def test_sample_tickets_are_deduplicated_to_latest_version(spark, medium_dir):
    def parse_versions(rows, source):
        for row in rows:
            yield row | {
                "updated_at": plain_instant(row["updated_at"] or ""),
                "source": source,
            }

    def version_sort_key(row):
        source_priority = ["landed", "page", "update"].index(row["source"])
        updated_at_key = [row["updated_at"]] if row["updated_at"] else []
        return (
            updated_at_key,
            row["fetched_at"],
            source_priority,
            row.get("page_id"),
            row.get("position"),
        )

    fetched_at_by_page = {
        row["page_id"]: row["fetched_at"]
        for row in read_table(medium_dir, "ticket_pages")
    }
    valid_rows = [
        row
        for row in run_reference_sql("ticket_pages_ingest", medium_dir)
        if not row["problem"]
    ]
    versions = [
        *parse_versions(latest_by_id(medium_dir, "tickets").values(), "landed"),
        *parse_versions(read_table(medium_dir, "ticket_updates"), "update"),
        *(
            row | {"source": "page", "fetched_at": fetched_at_by_page[row["page_id"]]}
            for row in valid_rows
        ),
    ]
    columns = ["id", "source", "subject", "status", "requester_id", "updated_at"]
    expected = {
        row["id"]: {c: row[c] for c in columns}
        for row in sorted(versions, key=version_sort_key)
    }
    assert (
        collect_by_key(incremental_analysis_run(spark, medium_dir).select(columns))
        == expected
    )


def test_multiple_incremental_runs_match_single_run(spark, awkward_dir, tmp_path):
    def run_and_collect(*directories):
        result_df = incremental_analysis_run(spark, *map(str, directories))
        return collect_dicts(result_df.drop("sentiment_label", "sentiment_score"))

    for run in (1, 0):
        for table in ("tickets", "ticket_details", "satisfaction_ratings"):
            write_table(tmp_path / f"run{run}", table, read_table(awkward_dir, table))
        for table in ("ticket_pages", "ticket_updates"):
            write_table(
                tmp_path / f"run{run}", table, read_table(awkward_dir, table)[run::2]
            )
        multi_run_rows = run_and_collect(tmp_path / f"run{run}", tmp_path / "spread")

    assert {row["source"] for row in multi_run_rows} == {"landed", "page", "update"}
    assert_same_rows(multi_run_rows, run_and_collect(awkward_dir, tmp_path / "once"))
    quarantines = [
        Workspace(spark, tmp_path / name).quarantine for name in ("spread", "once")
    ]
    assert_same_rows(*(collect_dicts(quarantine.read()) for quarantine in quarantines))


def test_tickets_are_prepared_once_whether_model_is_trained_or_loaded(spark, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def description_udf(key):
        udf_calls.add(1)
        return "atendimento excelente" if key % 2 else "produto quebrado"

    rating_col = F.expr("IF(id % 2 = 1, 5, 1) AS satisfaction_rating")
    tickets_df = spark.range(20).select(
        "id", description_udf("id").alias("description"), rating_col
    )
    workspace = Workspace(spark, tmp_path)
    for action in ("trained", "loaded"):
        udf_calls.value = 0
        stored_df = store_with_sentiment(prepare_tickets(tickets_df), workspace, "pt")
        assert (workspace.models.actions["sentiment"], udf_calls.value) == (action, 20)
        labels = dict(stored_df.select("id", "sentiment_label").collect())
        assert labels == {
            key: "positive" if key % 2 else "negative" for key in range(20)
        }
