import base64
import gzip
import hashlib
import random
import zlib

import pytest

from tests.llm.corpus import (
    sort_rows,
    generate_text,
    sample_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import create_df
from ticketlens.llm import captures, jobs, warc
from ticketlens.runtime import SPARK_ERRORS, default_settings

PAGES_SCHEMA = "page_id long, url string, html string"
RECORDS_SCHEMA = "record_type string, record_id string, concurrent_to array<string>"
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_pages(rows, min_revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        matching_ids = [
            row[0]
            for row in rows
            if (row[2] or "") == (html or "") and row[0] is not None
        ]
        original_id = (
            max(matching_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_reference


def build_raw_record(
    record_type: str, record_id: str, block: bytes, extra_headers: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: {record_id}\r\n{extra_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_round_trip_preserves_sample_pages(spark, medium_dir):
    rows = [tuple(row.values()) for row in sample_rows(medium_dir, "pages")]
    result_df = jobs.warc_round_trip(spark, medium_dir)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sort_rows(
        expected_pages(rows)
    )
    assert collect_sorted_tuples(result_df, "page_id", "requested_uri") == sort_rows(
        row[:2] for row in rows
    )


def test_duplicates_become_revisits_and_edge_case_pages_round_trip(
    spark, tmp_path, no_broadcasts
):
    # Page 6 is synthetic data crafted to look like the start of another record.
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "u", "é\0"),
        (4, "u", "é\0"),
        (None, "u", "no id"),
    ]
    rows += [
        (6, "http://a.example/x y\r\nWARC-Type: resource", "\r\n\r\nWARC/1.1\r\n\r\n")
    ]
    rows += [
        (7, "u", "twice"),
        (7, "u", "twice"),
        (5, "u", "twice"),
        (8, "u", generate_text(8, 200_000)),
    ]
    rows += [(i, f"http://b.example/{i}", "hot page") for i in [None, *range(10, 50)]]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows)
    ).repartition(3)
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    result_df = jobs.warc_round_trip(
        spark, tmp_path, f"{tmp_path}/crawl[1]", min_revisit_bytes=3
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sort_rows(
        expected_pages(rows, min_revisit_bytes=3)
    )

    responses_df = warc.read_records(spark, f"{tmp_path}/crawl[1]").filter(
        "record_type = 'response'"
    )
    assert {row.payload.decode() for row in responses_df.collect()} == {
        row[2] or "" for row in rows
    }


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(1, "https://a.example/p?q#r", "<p>"), (2, "u", "<p>")]
    )
    captures.archive_pages(pages_df.coalesce(1), f"{tmp_path}/crawl")
    (archive_path,) = (tmp_path / "crawl").glob("*.warc.gz")
    remaining_bytes = archive_path.read_bytes()
    members = []
    while remaining_bytes:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining_bytes))
        remaining_bytes = decompressor.unused_data
        assert decompressor.eof
    for record, record_type in zip(
        members, "request revisit metadata request response metadata".split()
    ):
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(f"WARC/1.1\r\nWARC-Type: {record_type}\r\n".encode())
        assert header.endswith(
            b"Content-Length: %d" % len(block.removesuffix(b"\r\n\r\n"))
        )
    assert len(members) == 6
    assert b"GET /p?q HTTP/1.1\r\nHost: a.example\r\n" in members[0]


def test_salvage_recovers_complete_records_from_truncated_external_archives(
    spark, tmp_path
):
    # Both archives are synthetic and deliberately truncated.
    concurrent_to_headers = "WARC-Concurrent-To: <b>\r\nWARC-Concurrent-To:\r\n <c>\r\n"
    first_record = build_raw_record("resource", "<a>", b"\xff", concurrent_to_headers)
    second_record = build_raw_record("resource", "<d>", b"123456")
    (tmp_path / "short.warc").write_bytes(first_record + second_record[:-7])
    (tmp_path / "short.warc.gz").write_bytes(
        gzip.compress(first_record) + gzip.compress(second_record)[:30]
    )
    records_df = warc.read_records(spark, str(tmp_path), salvage=True)
    actual_df = records_df.selectExpr(
        "position", "concurrent_to", "payload", "error IS NULL"
    )
    expected = [
        (0, ["<b>", "<c>"], b"\xff", True),
        (len(first_record), None, None, False),
    ]
    assert collect_sorted_tuples(actual_df) == sort_rows(expected * 2)
    with pytest.raises(SPARK_ERRORS, match="short.warc.gz"):
        warc.read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("salvage", [False, True])
def test_reads_archives_larger_than_a_partition_or_batch(spark, tmp_path, salvage):
    # Synthetic payloads: random bytes, plus runs of the line delimiters that files are split on.
    rng = random.Random(0)
    payloads = [rng.randbytes(rng.randrange(60_000)) for _ in range(60)]
    payloads += [bytes(rng.choices(b"\r\n\0", k=size)) for size in (0, 1, 2, 3, 9_000)]
    records = [
        build_raw_record("resource", str(i), block) for i, block in enumerate(payloads)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "empty.warc.gz").touch()
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "100k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with default_settings(spark, spark_conf):
        records_df = warc.read_records(spark, str(tmp_path), salvage)
        actual = collect_sorted_tuples(records_df, "record_id", "payload", "error")
    assert actual == sort_rows(
        [(str(i), block, None) for i, block in enumerate(payloads)] * 3
    )


def test_joins_concurrent_records_in_both_directions_and_via_request(
    spark, many_partitions
):
    rows = [
        *[
            ("response", "r1", []),
            ("request", "q1", ["r1"]),
            ("metadata", "m1", ["q1"]),
        ],
        *[("metadata", "m0", ["r1", "q1", "r2"])] * 2,
        *[("revisit", "r2", ["q2", "absent"]), ("request", "q2", None)],
        *[("resource", "r3", None), ("response", None, None)],
        *[
            ("request", "orphan", ["absent", None]),
            ("warcinfo", "i", ["r1"]),
            (None, None, None),
        ],
    ]
    captures_df = captures.assemble_captures(
        with_conflicting_columns(create_df(spark, RECORDS_SCHEMA, rows))
    )
    actual = collect_sorted_tuples(
        captures_df, "capture.record_id", "requests.record_id", "metadata.record_id"
    )
    expected = [("r1", ["q1"], ["m0", "m1"]), ("r2", ["q2"], ["m0"])]
    assert actual == sort_rows([*expected, ("r3", [], []), (None, [], [])])


def test_capture_with_many_related_records_is_split_across_rows(spark):
    rows = [("response", "r", []), *[("metadata", f"m{i}", ["r"]) for i in range(200)]]
    capture_rows = captures.assemble_captures(
        create_df(spark, RECORDS_SCHEMA, rows), companions_per_row=20
    ).collect()
    assert (
        len({record.record_id for row in capture_rows for record in row.metadata})
        == 200
    )
    assert max(len(row.metadata) for row in capture_rows) < 40


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, PAGES_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.warc_round_trip(spark, tmp_path).collect() == []
