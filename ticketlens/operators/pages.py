"""Parse raw responses from the ticket list endpoint and check pulls for completeness."""

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ticketlens.operators.skew import running_totals
from ticketlens.operators.versions import get_latest_records
from ticketlens.runtime import checkpoint, default_settings
from ticketlens.schemas import STRING, TICKET_FIELDS_SCHEMA

# JSON allows duplicate keys in an object; the last value is used.
_JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
# No column can store a number or nested value beyond these length and depth limits.
_LONGEST_NUMBER, _DEEPEST_VALUE = 300, 100


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each record into a typed ticket row with ``page_id``, ``position`` and ``problem``.

    A page that is not a successful response containing one JSON array yields a single ``bad_page``
    row at position 0. A record without a valid id yields a ``bad_id`` row with the parsed
    ``record``. Ticket fields are null in both cases, and a page's first error row stores the
    unmodified response body in ``raw_text``. A field that is too large or has the wrong JSON type
    becomes null without affecting other fields.

    ``pages`` must be deduplicated. The result is checkpointed to avoid reparsing the bodies.
    """
    return _parse_and_checkpoint(pages, _extract_records)


def pull_outcomes(pages: DataFrame) -> DataFrame:
    """Check each pull from page 1 up to the first missing, invalid or partial page.

    Returns the ``outcome`` (``missing_page``, ``bad_page`` or ``complete``), that ``stop_page``
    and the number of ``records`` received up to it. Only the latest attempt per page is used.
    Bodies are reduced to their record count before any shuffle.
    """
    attempts = _get_latest_attempts(_parse_and_checkpoint(pages, _extract_page_sizes))
    totals_df = running_totals(
        attempts, ["pull_id"], ["page_no"], sums=["pages"], minima=["stop"]
    )
    # A page is reached if no earlier page is missing or ended the pull.
    is_reached = "pages = 1 AND running_pages = page_no AND coalesce(running_stop = page_no, true)"
    return (
        totals_df.selectExpr("*", f"{is_reached} AS reached")
        .groupBy("pull_id")
        .agg(
            F.expr("int(count_if(reached AND stop IS NULL) + 1) AS stop_page"),
            F.expr("coalesce(sum(size) FILTER (WHERE reached), 0) AS records"),
            F.expr(
                "bool_or(size IS NULL) FILTER (WHERE reached AND stop IS NOT NULL) AS broken"
            ),
        )
        .selectExpr(
            "pull_id",
            "IF(broken IS NULL, 'missing_page', IF(broken, 'bad_page', 'complete')) AS outcome",
            "stop_page",
            "records",
        )
    )


def _parse_and_checkpoint(
    pages: DataFrame, extract: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse page bodies into ``elements``, apply ``extract`` and checkpoint the result.

    Spark's parser rejects some well-formed JSON, such as a thousand-digit number. The few rejected
    pages that look like arrays are therefore marked ``doubtful`` and sent to a fallback parser.
    """
    with default_settings(pages.sparkSession, _JSON_SETTINGS):
        parsed_df = checkpoint(extract(_with_elements(pages)))
        fallback_df = parsed_df.where("doubtful IS NOT NULL").select("doubtful.*")
        resolved_df = parsed_df.where("doubtful IS NULL").drop("doubtful")
        if not fallback_df.count():
            return resolved_df
        reparsed_df = extract(_with_tolerant_elements(fallback_df)).drop("doubtful")
        return resolved_df.union(checkpoint(reparsed_df))


def _extract_records(pages: DataFrame) -> DataFrame:
    fields_ddl = ", ".join(f"{name}: VARIANT" for name in TICKET_FIELDS_SCHEMA.names)
    id_sql = _ticket_id_sql("try_variant_get(element, '$.id', 'variant')")
    records_df = (
        pages.withColumn("ids", F.expr(f"transform(elements, element -> {id_sql})"))
        .withColumn(
            "first_bad",
            F.expr("array_position(transform(ids, id -> id IS NULL), true)"),
        )
        .selectExpr(
            "page_id",
            "fetched_at",
            "doubtful",
            """inline(coalesce(
                transform(elements, (element, i) -> struct(
                    i + 1 AS position, element AS element, ids[i] AS id,
                    IF(i + 1 = first_bad, body, NULL) AS raw_text
                )),
                array(struct(0 AS position, NULL AS element, NULL AS id, body AS raw_text))
            ))""",
        )
        .selectExpr("*", f"try_cast(element AS STRUCT<{fields_ddl}>) AS fields")
    )
    non_id_fields = [field for field in TICKET_FIELDS_SCHEMA if field.name != "id"]
    return records_df.selectExpr(
        "page_id",
        "position",
        "CASE WHEN position = 0 THEN 'bad_page' WHEN id IS NULL THEN 'bad_id' END AS problem",
        "raw_text",
        "IF(id IS NULL, to_json(element), NULL) AS record",
        "id",
        *[
            f"IF(id IS NULL, NULL, {_cast_field_sql(f)}) AS {f.name}"
            for f in non_id_fields
        ],
        "fetched_at",
        "doubtful",
    )


def _extract_page_sizes(pages: DataFrame) -> DataFrame:
    columns = ("pull_id", "page_no", "fetched_at", "page_id", "per_page", "doubtful")
    return pages.selectExpr(*columns, "array_size(elements) AS size")


def _get_latest_attempts(sizes: DataFrame) -> DataFrame:
    """Return the latest attempt for each page.

    ``size`` is null for an invalid page. ``stop`` is the page number unless the page is full.
    """
    return get_latest_records(
        sizes, ["pull_id", "page_no"], ["fetched_at", "page_id"]
    ).selectExpr(
        "pull_id",
        "page_no",
        "size",
        "int(page_no >= 1) AS pages",
        "IF(page_no < 1 OR size >= greatest(per_page, 1), NULL, page_no) AS stop",
    )


def _with_elements(pages: DataFrame) -> DataFrame:
    """Add ``elements``, the body parsed as an array of variants, or null for an invalid page.

    The parser ignores trailing content after the first JSON value. To detect it, the body is
    wrapped in an array with its hash as a sentinel, which is the second element only if the body
    has no trailing content.
    """
    wrapped_sql = "try_parse_json(concat('[', body, ',', string(xxhash64(body)), ']'))"
    elements_sql = """IF(
        try_variant_get(sealed, '$[1]', 'bigint') = xxhash64(body),
        try_variant_get(sealed, '$[0]', 'array<variant>'), NULL
    )"""
    needs_reparse = (
        r"elements IS NULL AND http_status = 200 AND body RLIKE r'(?s)\A\s*\[.*\]\s*\z'"
    )
    return (
        pages.withColumn(
            "sealed", F.expr(f"IF(http_status = 200, {wrapped_sql}, NULL)")
        )
        .withColumn("elements", F.expr(elements_sql))
        .withColumn("doubtful", F.when(F.expr(needs_reparse), F.struct(*pages.columns)))
    )


def _with_tolerant_elements(pages: DataFrame) -> DataFrame:
    """Parse like ``_with_elements``, but first null oversized numbers and truncate deep nesting."""
    names = TICKET_FIELDS_SCHEMA.names

    def parse_int(text: str) -> int | None:
        return int(text) if len(text) <= _LONGEST_NUMBER else None

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    def sanitize(value: object, depth: int) -> object:
        if isinstance(value, dict):
            return {
                key: sanitize(item, depth - 1) for key, item in value.items() if depth
            }
        if isinstance(value, list):
            return [sanitize(item, depth - 1) for item in value if depth]
        return None if value in (float("inf"), float("-inf")) else value

    def split_json_array(body: str) -> list[str] | None:
        try:
            elements = json.loads(
                body, parse_int=parse_int, parse_constant=reject_constant
            )
        except (ValueError, RecursionError):
            return None
        records = [
            {k: e[k] for k in names if k in e} if type(e) is dict else e
            for e in elements
        ]
        return [json.dumps(sanitize(record, _DEEPEST_VALUE)) for record in records]

    @F.pandas_udf("array<string>")
    def split_bodies(bodies: pd.Series) -> pd.Series:
        return bodies.map(split_json_array)

    return pages.withColumn("texts", split_bodies("body")).selectExpr(
        "*",
        "transform(texts, text -> try_parse_json(text)) AS elements",
        "NULL AS doubtful",
    )


def _ticket_id_sql(value: str) -> str:
    return rf"""CASE schema_of_variant({value})
        WHEN 'BIGINT' THEN bigint({value})
        WHEN 'STRING' THEN try_cast(regexp_substr(string({value}), r'^[0-9]+\z') AS BIGINT)
    END"""


def _cast_field_sql(field: StructField) -> str:
    """Return SQL that casts a field to its declared type, or to null on a JSON type mismatch."""
    value = f"fields.{field.name}"
    if field.name == "tags":
        string_tags = f"""filter(
            try_cast({value} AS ARRAY<VARIANT>), tag -> schema_of_variant(tag) = 'STRING'
        )"""
        tags_array = (
            f"IF(schema_of_variant({value}) = 'STRING', array({value}), {string_tags})"
        )
        return f"CAST({tags_array} AS ARRAY<STRING>)"
    cast_sql = f"try_cast({value} AS {field.dataType.simpleString()})"
    if field.name == "custom_fields":
        return cast_sql
    json_type = "STRING" if field.dataType == STRING else "BIGINT"
    return f"IF(schema_of_variant({value}) = '{json_type}', {cast_sql}, NULL)"
