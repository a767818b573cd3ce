"""Write web pages as WARC transactions and group related records into captures.

A *capture* is a response, revisit or resource record. It is linked to its request and metadata
records by ``WARC-Concurrent-To``, in either direction. These records can be in any archive.
"""

import re
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import prepare_lookup, materialise, to_valid_utf8
from ticketlens.llm.warc import (
    CRLF,
    WARC_FIELDS_CONTENT_TYPE,
    field,
    payload_digest,
    serialize_record,
    write_archives,
)

CAPTURE_TYPES = ("response", "revisit", "resource")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RESPONSE_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Extracts a URL's host and its path, including the query string.
_URL_PARTS_PATTERN = re.compile(
    r"(?:[^:/?#]+:)?(?://(?:[^/?#@]*@)?([^/?#]*))?/?([^#]*)"
)


def archive_pages(
    pages_df: DataFrame,
    output_dir: str,
    date: str = "2025-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> None:
    """Write each row of ``page_id, url, html`` as a capture with its request and metadata.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as the response and the others as revisits of it. Null ids sort lowest,
    and ties are broken by record id. The metadata record stores the ``page-id``.

    Null HTML is treated as empty, long HTML is not truncated, and a null URL becomes
    ``about:blank``. Record ids are derived from the row, so duplicate rows produce duplicate
    records. Other columns are ignored, and empty input produces an empty archive.
    """
    uri = F.coalesce(F.nullif(to_valid_utf8("url"), F.lit("")), F.lit("about:blank"))
    for unsafe_char in " \t\r\n":
        uri = F.replace(uri, F.lit(unsafe_char), F.lit(f"%{ord(unsafe_char):02X}"))
    payload = to_valid_utf8("html").cast("binary")
    hashed_df = (
        pages_df.select("page_id", uri.alias("uri"), payload.alias("payload"))
        .withColumn("content", F.sha2("payload", 256))
        .withColumn("seed", F.md5(F.to_json(F.struct("page_id", "uri", "content"))))
    )
    originals_df = (
        hashed_df.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "seed")).seed.alias("original"),
            F.count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    captures_df = hashed_df.join(prepare_lookup(originals_df), "content", "left").drop(
        "content", "pages"
    )
    write_archives(captures_df, partial(_build_transaction_records, date), output_dir)


def assemble_captures(
    records_df: DataFrame, companions_per_row: int = 1000
) -> DataFrame:
    """Group records into one nested row per capture: ``capture, requests, metadata, part``.

    ``records_df`` must have ``record_type``, ``record_id`` and ``concurrent_to``. All other columns
    are nested too, so drop unneeded ones first. References are followed in both directions, and
    metadata may also reference the capture's request.

    Related records are deduplicated per capture and sorted by id; orphaned records are dropped.
    A capture with a null id or no related records gets empty arrays. Duplicate captures are
    preserved, and empty input returns no rows. If a capture has more than ``companions_per_row``
    related records, they are split across rows numbered by ``part``.
    """
    materialised_df = materialise(
        records_df.select(F.struct("*").alias("record"))
    ).select("record", "record.record_type", "record.record_id", "record.concurrent_to")
    captures_df = materialised_df.filter(F.col("record_type").isin(*CAPTURE_TYPES))
    related_df = _join_related_records(
        captures_df, materialised_df.filter("record_type IN ('request', 'metadata')")
    )
    oversized_df = (
        related_df.groupBy("capture_id")
        .count()
        .filter(F.col("count") > companions_per_row)
    )
    num_parts = F.coalesce(F.ceil(F.col("count") / companions_per_row), F.lit(1))
    sorted_records = F.array_sort(F.collect_list("record"), _compare_by_record_id)
    nested_df = (
        related_df.join(prepare_lookup(oversized_df), "capture_id", "left")
        .groupBy("capture_id", F.pmod(F.xxhash64("record_id"), num_parts).alias("part"))
        .agg(sorted_records.alias("listed"))
    )
    joined_df = captures_df.selectExpr(
        "record_id AS capture_id", "record AS capture"
    ).join(nested_df, "capture_id", "left")
    return joined_df.selectExpr(
        "capture",
        "filter(coalesce(listed, array()), r -> r.record_type = 'request') AS requests",
        "filter(coalesce(listed, array()), r -> r.record_type = 'metadata') AS metadata",
        "coalesce(part, 0) AS part",
    )


def resolve_archived_pages(captures_df: DataFrame) -> DataFrame:
    """Resolve each capture to its page id and the record that stores its payload.

    Returns ``page_id, capture, requests, original_page_id, original``. For a revisit, ``original``
    is the referenced record, or null if it is missing from the archives. For other record types,
    it is the capture itself.
    """
    metadata_fields = F.array_join("metadata.fields", CRLF)
    page_id = field(metadata_fields, "page-id").try_cast("long").alias("page_id")
    pages_df = materialise(captures_df.select(page_id, "capture", "requests"))
    referenced_ids_df = (
        pages_df.selectExpr("capture.refers_to AS named").dropna().distinct()
    )
    originals_df = materialise(
        pages_df.join(referenced_ids_df, F.expr("capture.record_id = named"))
        .selectExpr("named", "page_id AS original_page_id", "capture AS original")
        .dropDuplicates(["named"])
    )
    is_revisit = F.expr("capture.record_type = 'revisit'")
    revisits_df = pages_df.filter(is_revisit).join(
        originals_df, F.expr("capture.refers_to = named"), "left"
    )
    non_revisits_df = pages_df.filter(~is_revisit).selectExpr(
        "*", "page_id AS original_page_id", "capture AS original"
    )
    return non_revisits_df.unionByName(revisits_df.drop("named"))


def _join_related_records(captures_df: DataFrame, related_df: DataFrame) -> DataFrame:
    """Join request and metadata records to their captures as ``capture_id, record_id, record``."""
    inbound_df = related_df.select(
        F.explode("concurrent_to").alias("capture_id"), "record_id", "record"
    )
    outbound_df = captures_df.selectExpr(
        "record_id AS capture_id", "explode(concurrent_to) AS record_id"
    )
    direct_df = inbound_df.unionByName(
        outbound_df.join(related_df.select("record_id", "record"), "record_id")
    )
    requests_df = direct_df.filter("record.record_type = 'request'").selectExpr(
        "capture_id", "record_id AS request_id"
    )
    via_request_df = (
        inbound_df.filter("record.record_type = 'metadata'")
        .withColumnRenamed("capture_id", "request_id")
        .join(requests_df.distinct(), "request_id")
        .drop("request_id")
    )
    return materialise(
        direct_df.unionByName(via_request_df).dropDuplicates(
            ["capture_id", "record_id"]
        )
    )


def _compare_by_record_id(one: Column, other: Column) -> Column:
    is_greater = one.record_id > other.record_id
    is_less = one.record_id < other.record_id
    return F.when(is_greater, 1).when(is_less, -1).otherwise(0)


def _build_transaction_records(
    date: str,
    page_id: int | None,
    uri: str,
    payload: bytes,
    seed: str,
    original: str | None,
) -> list[bytes]:
    """Build the request, response (or revisit) and metadata records for a page."""
    capture_id, (host, path) = _make_record_id(
        "capture", seed
    ), _URL_PARTS_PATTERN.match(uri).groups("")
    common_headers = {"WARC-Date": date, "WARC-Target-URI": uri}

    def build_related_record(record_type: str, content_type: str, block: str) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(record_type, seed),
            **common_headers,
        }
        headers |= {"WARC-Concurrent-To": capture_id, "Content-Type": content_type}
        return serialize_record(headers, block.encode())

    capture_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": capture_id,
        **common_headers,
    }
    capture_headers["WARC-Payload-Digest"] = f"sha1:{payload_digest(payload)}"
    capture_headers["Content-Type"] = "application/http; msgtype=response"
    response = _RESPONSE_HEADER_TEMPLATE % len(payload)
    if original in (None, seed):
        response += payload
    else:
        capture_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        }
        capture_headers["WARC-Refers-To"] = _make_record_id("capture", original)
    request = f"GET /{path} HTTP/1.1{CRLF}Host: {host}{CRLF}{CRLF}"
    return [
        build_related_record("request", "application/http; msgtype=request", request),
        serialize_record(capture_headers, response),
        build_related_record(
            "metadata",
            WARC_FIELDS_CONTENT_TYPE,
            "" if page_id is None else f"page-id: {page_id}{CRLF}",
        ),
    ]


def _make_record_id(kind: str, seed: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, kind + seed).urn}>"
