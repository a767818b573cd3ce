"""Test atomic dataset writes and reading files written by other tools."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, collect_dicts, count_scanned_rows
from ticketlens.errors import MissingDataset, TicketLensError
from ticketlens.operators.skew import narrowed_to
from ticketlens.schemas import (
    ENRICHED_TICKET_SCHEMA,
    LONG,
    STRING,
    build_schema,
    create_small_dataframe,
)
from ticketlens.sources.datasets import Dataset, KeyedDataset
from ticketlens.sources.raw import RawTables

NOTE_SCHEMA = build_schema(id=LONG, note=STRING)


def create_notes_df(spark, *rows):
    return create_small_dataframe(spark, rows, NOTE_SCHEMA).coalesce(1)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_replace_and_append(spark, tmp_path):
    dataset = Dataset(spark, tmp_path / "odd [name] *", NOTE_SCHEMA)
    with pytest.raises(MissingDataset):
        dataset.read()
    dataset.create_if_missing()
    assert collect_sorted_rows(dataset.read()) == []

    dataset.replace(create_notes_df(spark, (1, "a")))
    assert collect_sorted_rows(dataset.append(create_notes_df(spark, (2, "b")))) == [
        (2, "b")
    ]
    snapshot_df = dataset.read()
    dataset.replace(snapshot_df.selectExpr("id + 10 AS id", "note"))
    dataset.create_if_missing()
    assert collect_sorted_rows(dataset.read()) == [(11, "a"), (12, "b")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]
    assert [commit.number for commit in dataset.commits.superseded()] == [1, 2, 3]


def test_failed_write_leaves_dataset_unchanged(spark, tmp_path):
    dataset = Dataset(spark, tmp_path, NOTE_SCHEMA)
    dataset.replace(create_notes_df(spark, (1, "a")))
    failing_df = spark.range(8).selectExpr(
        "id", "IF(id < 7, 'b', raise_error('lost')) AS note"
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        dataset.replace(failing_df)
    assert collect_sorted_rows(dataset.read()) == [(1, "a")]


def test_upserts_replace_by_key_and_are_compacted(spark, tmp_path):
    dataset = KeyedDataset(spark, tmp_path, NOTE_SCHEMA, ["id"], max_parts=3)
    dataset.upsert(create_notes_df(spark, (1, "a"), (2, "a")))
    dataset.upsert(create_notes_df(spark, (2, "b"), (3, "b")), tag="batch1")
    dataset.upsert(create_notes_df(spark, (3, None)))
    assert collect_sorted_rows(dataset.read()) == [(1, "a"), (2, "b"), (3, None)]

    dataset.upsert(create_notes_df(spark, (4, "d")))
    assert len(dataset.commits.live()) == 1
    assert collect_sorted_rows(dataset.read()) == [
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, "d"),
    ]
    assert dataset.commits.has("batch1") and not dataset.commits.has("batch")


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, tmp_path):
    dataset = KeyedDataset(spark, tmp_path, NOTE_SCHEMA, ["id"], max_parts=2)
    dataset.replace_sorted(
        spark.range(5_000).selectExpr("id", "md5(string(id)) AS note")
    )
    for batch in ([(1, "a"), (2, "a")], [(2, "b")], [(-1, "c"), (1, "c")]):
        dataset.upsert(create_notes_df(spark, *batch))
    assert [(c.number, c.kind) for c in dataset.commits.live()] == [
        (1, "full"),
        (6, "folded"),
    ]
    assert [commit.number for commit in dataset.commits.superseded()] == [2, 3, 4, 5]
    assert collect_sorted_rows(dataset.read().filter("length(note) = 1")) == [
        (-1, "c"),
        (1, "c"),
        (2, "b"),
    ]
    assert dataset.read().count() == 5_001


def test_small_batch_lookup_scans_only_part_of_sorted_table(
    spark, many_partitions, tmp_path
):
    dataset = KeyedDataset(spark, tmp_path, NOTE_SCHEMA, ["id"])
    dataset.replace_sorted(
        spark.range(8_000).repartition(5).selectExpr("id", "'old' AS note")
    )
    matched_df = narrowed_to(
        dataset.read(), create_notes_df(spark, (3, "a"), (5, "b"), (7_990, "c")), "id"
    )
    assert collect_sorted_rows(matched_df) == [(3, "old"), (5, "old"), (7_990, "old")]
    assert len(dataset.read().inputFiles()) == 8
    assert 0 < count_scanned_rows(matched_df) < 3_000


def test_json_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    saved_df = RawTables(spark, awkward_dir).rows("saved_tickets")
    dataset = Dataset(spark, tmp_path, ENRICHED_TICKET_SCHEMA, "json")
    dataset.replace(saved_df)
    assert_same_rows(collect_dicts(dataset.read()), collect_dicts(saved_df))


def test_reads_json_array_and_json_lines_files(spark, tmp_path):
    records = [{"id": 1, "note": "a\nb", "extra": 0}, {"id": 2}]
    (tmp_path / "array.json").write_text("\n" + json.dumps(records, indent=2))
    (tmp_path / "lines.jsonl").write_text(
        '{"id": 3, "note": ""}\n{"id": 4, "note": null}\n'
    )
    dir_dataset = Dataset(spark, tmp_path, NOTE_SCHEMA, "json")
    assert collect_sorted_rows(dir_dataset.read()) == [
        (1, "a\nb"),
        (2, None),
        (3, ""),
        (4, None),
    ]
    dir_dataset.replace(create_notes_df(spark, (5, "e")))
    assert collect_sorted_rows(dir_dataset.read()) == [(5, "e")]

    file_dataset = Dataset(spark, tmp_path / "array.json", NOTE_SCHEMA, "json")
    assert collect_sorted_rows(file_dataset.read()) == [(1, "a\nb"), (2, None)]
    with pytest.raises(TicketLensError, match="is a file"):
        file_dataset.replace(create_notes_df(spark))


def test_truncated_file_is_unreadable(spark, tmp_path):
    # The JSON is intentionally truncated.
    (tmp_path / "cut.json").write_text('{"id": 1}\n{"id": 2, "no')
    assert not Dataset(spark, tmp_path, NOTE_SCHEMA, "json").is_readable()


def test_connection_error_is_not_treated_as_corruption(spark, tmp_path, monkeypatch):
    dataset = Dataset(spark, tmp_path, NOTE_SCHEMA)
    dataset.replace(create_notes_df(spark, (1, "a")))
    # Simulate a connection failure using the error format of Spark's file reader.
    error_expr = (
        "raise_error('[FAILED_READ_FILE.NO_HINT] java.net.ConnectException: refused')"
    )
    monkeypatch.setattr(dataset, "read", lambda: spark.range(1).selectExpr(error_expr))
    with pytest.raises((Py4JJavaError, PySparkException), match="ConnectException"):
        dataset.is_readable()
