"""Test helpers for building small tables and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketlens.plans.sql import load_cross_check_queries
from ticketlens.schemas import RAW_SCHEMAS, create_small_dataframe

CROSS_CHECKS = load_cross_check_queries()


def make_timestamp(seconds: float = 0) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def create_df(spark, schema: str, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


def create_df_from_dicts(spark, schema: StructType, *rows: dict):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_small_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_table(
    data_dir, table: str, rows: list[dict], part: str | None = None
) -> None:
    """Write a raw table as a single Parquet file, or as a part file if ``part`` is given."""
    path = Path(data_dir, f"{table}.parquet", *([f"{part}.parquet"] if part else []))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMAS[table])), path
    )


def read_table(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def latest_by_id(data_dir, table: str) -> dict[int, dict]:
    rows = sorted(read_table(data_dir, table), key=lambda row: row.get("fetched_at", 0))
    return {row["id"]: row for row in rows}


def collect_dicts(df) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps normalized to UTC."""
    return _normalize_rows(df.toArrow())


def collect_by_key(df, key: str = "id") -> dict:
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def evaluate(spark, column_fn, values, data_type: str = "string") -> list:
    """Apply a column function to the given values and return the results in input order."""
    input_df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    results = collect_by_key(
        input_df.select("place", column_fn("value").alias("result")), "place"
    )
    return [results[index]["result"] for index in range(len(values))]


def run_reference_sql(job: str, data_dir) -> list[dict]:
    """Run a job's DuckDB reference query against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in RAW_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                parquet_glob = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(parquet_glob)).create_view(table)
        return _normalize_rows(connection.sql(CROSS_CHECKS[job]).to_arrow_table())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _values_match(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"got and expected {mismatches} in {actual_row}"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df) -> int:
    """Count the rows an already collected DataFrame scanned from Parquet, after data skipping."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def _normalize_rows(table: pa.Table) -> list[dict]:
    return [
        {name: _normalize_value(name, value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _normalize_value(column_name: str, value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if column_name == "custom_fields" and isinstance(value, str):
        return sorted(json.loads(value).items())
    return value


def _row_sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)
