"""Streams give the batch result however their input is cut, and survive a stop at a bad moment."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_table,
    run_reference_sql,
    write_table,
)
from ticketlens.errors import MissingDataset
from ticketlens.plans import streams
from ticketlens.sources.commits import CommitFolder
from ticketlens.sources.datasets import KeyedDataset
from ticketlens.sources.raw import RawTables
from ticketlens.streaming.sinks import run_available_now
from ticketlens.streaming.tickets import DAILY_COUNT_SCHEMA, count_daily_tickets


@pytest.mark.parametrize(
    "job, streamed, static",
    [
        (streams.stream_ticket_upsert, "ticket_updates", ["tickets"]),
        (streams.stream_enrich_tickets, "ticket_updates", ["ticket_details"]),
        (streams.stream_daily_tickets, "tickets", []),
        (streams.stream_request_rate, "request_log", []),
        (streams.stream_rating_kpis, "satisfaction_ratings", []),
    ],
)
def test_a_stream_cut_in_two_and_stopped_mid_batch(
    spark, awkward_dir, tmp_path, monkeypatch, job, streamed, static
):
    data_dir = str(tmp_path / "data")
    work_dir = str(tmp_path / "work")
    for table in static:
        write_table(data_dir, table, read_table(awkward_dir, table))
    rows = read_table(awkward_dir, streamed)
    write_table(data_dir, streamed, rows[::2], part="first")
    job(spark, data_dir, work_dir)

    publish = CommitFolder.publish

    def publish_then_stop(*arguments):
        publish(*arguments)
        raise InterruptedError("stopped between the write and the stream's own commit")

    write_table(data_dir, streamed, rows[1::2], part="second")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(CommitFolder, "publish", publish_then_stop)
        job(spark, data_dir, work_dir)

    assert_same_rows(
        collect_dicts(job(spark, data_dir, work_dir)),
        run_reference_sql(job.__name__, awkward_dir),
    )


def test_a_backlog_is_worked_off_in_batches_and_folded_together(
    spark, awkward_dir, tmp_path
):
    rows = read_table(awkward_dir, "tickets")
    for part in range(3):
        write_table(tmp_path, "tickets", rows[part::3], part=f"part{part}")
    target = KeyedDataset(
        spark, tmp_path / "counts", DAILY_COUNT_SCHEMA, ["created_date"], max_parts=2
    )
    arriving = RawTables(spark, tmp_path).stream("tickets", max_bytes_per_batch=1)
    run_available_now(
        spark, count_daily_tickets(arriving, target), str(tmp_path / "position")
    )

    kinds = [commit.kind for commit in target.commits.history()]
    assert kinds == ["full", "part", "part", "full", "part"]
    assert_same_rows(
        collect_dicts(target.read()),
        run_reference_sql("stream_daily_tickets", awkward_dir),
    )


def test_a_stream_of_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(MissingDataset, match="request_log"):
        streams.stream_request_rate(spark, str(tmp_path))
