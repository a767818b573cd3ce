"""Read and write WARC 1.1 archives (ISO 28500) on any file system that Spark supports."""

import base64
import hashlib
import io
import zlib
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ticketlens.llm.tables import limit_arrow_batch_size
from ticketlens.sources.files import HadoopFileSystem, escape_glob

CRLF = "\r\n"
WARC_FIELDS_CONTENT_TYPE = "application/warc-fields"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_MAX_MEMBER_BYTES = 2**24 - 1
_DECOMPRESS_CHUNK_BYTES = 2**12
_BYTES_PER_BATCH = 2**22
# The middle of CRLF CRLF. Splitting on blank lines keeps each row no longer than a record.
_SPLIT_DELIMITER = b"\n\r"
_MAX_CONCURRENT_RENAMES = 32
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "position": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fields": pa.string(),
        "error": pa.string(),
    }
)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload as 32 uppercase base32 characters."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record to bytes, adding the ``Content-Length`` header."""
    header_lines = "".join(f"{name}: {value}{CRLF}" for name, value in headers.items())
    header_bytes = f"WARC/1.1{CRLF}{header_lines}Content-Length: {len(block)}".encode()
    return _HEADER_TERMINATOR.join([header_bytes, block, b""])


def write_archives(
    df: DataFrame,
    render: Callable[..., list[bytes]],
    output_dir: str,
    rows_per_file: int = 50_000,
) -> None:
    """Write each row's records, from ``render(**row)``, to ``*.warc.gz`` files in a new directory.

    Each record is compressed separately, as WARC tools expect. Writes use Spark's commit
    protocol, so task retries leave no partial files.
    """
    # Spark's text writer always appends a line separator. Use it to supply the trailing zero byte
    # that ends every gzip member holding less than 16 MiB.
    members_df = df.mapInArrow(partial(_compress_records, render), "members binary")
    writer = members_df.selectExpr("string(members)").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    with limit_arrow_batch_size(df.sparkSession):
        writer.text(output_dir, compression="none", lineSep="\0")
    fs = HadoopFileSystem(df.sparkSession)
    paths = fs.glob(output_dir, "part-*.txt")
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                fs.rename, paths, [f"{p.removesuffix('.txt')}.warc.gz" for p in paths]
            )
        )


def read_records(
    spark: SparkSession, input_dir: str, salvage: bool = False
) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in a directory, returning one row per record.

    ``position`` is the uncompressed byte offset. HTTP messages are split into ``http_head`` and
    ``payload``; ``payload_bytes`` and ``payload_digest`` are computed from the payload. ``fields``
    holds a metadata record's entries. A file with a malformed or truncated record yields the
    preceding records, followed by one ``error`` row. An empty file yields no rows.

    Compressed files of any size are streamed, and corrupt gzip data fails the job. With
    ``salvage``, corruption yields an ``error`` row instead, but each file is loaded fully into
    memory, as uncompressed files always are, and must be under 2 GB.
    """
    path = escape_glob(input_dir)
    binary_glob = "*.{warc,warc.gz}" if salvage else "*.warc"
    binary_df = spark.read.load(path, "binaryFile", pathGlobFilter=binary_glob)
    chunks_df = binary_df.selectExpr("_metadata.file_path AS path", "content")
    if not salvage:
        streamed_df = spark.read.text(
            path, lineSep=_SPLIT_DELIMITER.decode(), pathGlobFilter="*.warc.gz"
        )
        chunks_df = chunks_df.union(
            streamed_df.selectExpr("_metadata.file_path", "binary(value)")
        )
    return chunks_df.mapInArrow(_parse_files, from_arrow_schema(_RECORD_SCHEMA))


def field(headers: Column, name: str) -> Column:
    """Extract a field's first value from ``head``, ``http_head`` or ``fields``; null if absent."""
    pattern = F.lit(rf"(?im)^\Q{name}\E:[ \t]*(.*)$")
    return F.try_element_at(F.regexp_extract_all(headers, pattern, 1), F.lit(1))


def _compress_records(
    render: Callable[..., list[bytes]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress each row's records into concatenated gzip members, omitting the final zero byte.

    Each record becomes one member, or several if it exceeds ``_MAX_MEMBER_BYTES``.
    """
    for batch in batches:
        members = []
        for row in batch.to_pylist():
            row_members = [
                zlib.compress(
                    record[offset : offset + _MAX_MEMBER_BYTES],
                    zlib.Z_BEST_SPEED,
                    _GZIP_WBITS,
                )
                for record in render(**row)
                for offset in range(0, len(record), _MAX_MEMBER_BYTES)
            ]
            members += [b"".join(row_members)[:-1]] if row_members else []
        yield pa.record_batch({"members": pa.array(members, pa.binary())})


def _reassemble_file(chunks: Iterator[memoryview]) -> Iterator[bytes]:
    """Yield a file's uncompressed content from its chunks, restoring the split delimiters."""
    first_chunk = next(chunks)
    yield from (
        _decompress_members(first_chunk)
        if first_chunk[:2] == b"\x1f\x8b"
        else [first_chunk]
    )
    for chunk in chunks:
        yield _SPLIT_DELIMITER + chunk


def _decompress_members(data: memoryview) -> Iterator[bytes]:
    """Decompress concatenated gzip members.

    Avoids the ``gzip`` module, which would copy a large buffer after every small member.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for start in range(0, len(data), _DECOMPRESS_CHUNK_BYTES):
        pending = data[start : start + _DECOMPRESS_CHUNK_BYTES]
        while pending:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
            yield decompressor.decompress(pending)
            pending = decompressor.unused_data
    if not decompressor.eof:
        raise EOFError("The file is cut off.")


class _ChunkReader(io.RawIOBase):
    """Read-only file-like wrapper around an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = b""
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(chunk), len(buffer))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        self._position += size
        return size


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        (path, memoryview(chunk.as_buffer()).cast("B"))
        for batch in batches
        for path, chunk in zip(batch["path"].to_pylist(), batch["content"])
    )
    rows, batch_bytes = [], 0
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        stream = io.BufferedReader(
            _ChunkReader(_reassemble_file(map(itemgetter(1), file_chunks)))
        )
        for row in _parse_file(path, stream):
            rows.append(row)
            batch_bytes += len(row.get("head", "")) + len(row.get("payload", b""))
            if batch_bytes > _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_file(path: str, stream: BinaryIO) -> Iterator[dict]:
    position = 0
    try:
        while version_line := stream.readline():
            if version_line.strip():
                yield {
                    "archive": path,
                    "position": position,
                    **_parse_record(version_line, stream),
                }
            position = stream.tell()
    except (ValueError, EOFError, zlib.error) as error:
        yield {"archive": path, "position": position, "error": str(error)}


def _parse_record(version_line: bytes, stream: BinaryIO) -> dict:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("No WARC record starts here.")
    lines = []
    while line := stream.readline().rstrip():
        if lines and line[0] in b" \t":
            lines[-1] += b" " + line.lstrip()
        else:
            lines.append(line)
    head = b"\r\n".join(lines).decode(errors="replace")
    entries = [line.partition(":") for line in head.split(CRLF)]
    entries = [(name.lower(), value.strip()) for name, _, value in entries]
    headers = dict(entries)

    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or int(content_length) >= 2**31:
        raise ValueError("The record has no usable Content-Length.")
    payload = stream.read(int(content_length))
    http_head = None
    if len(payload) < int(content_length):
        raise EOFError("The record is cut off.")
    content_type = headers.get("content-type", "").partition(";")[0].strip()
    if content_type == "application/http":
        http_head, _, payload = payload.partition(_HEADER_TERMINATOR)
        http_head = http_head.decode(errors="replace")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "concurrent_to": [
            value for name, value in entries if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "head": head,
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
        "fields": (
            payload.decode(errors="replace")
            if content_type == WARC_FIELDS_CONTENT_TYPE
            else None
        ),
    }
