"""I/O for JSON Lines files and files that contain a single JSON array of records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegralType, StructType

from ticketlens.schemas import build_schema
from ticketlens.sources.files import HadoopFileSystem, escape_glob

_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Fail on corrupt files instead of silently losing records.
_READ_OPTIONS = {"timeZone": "UTC", "mode": "FAILFAST"}
_BOM_AND_WHITESPACE = b"\xef\xbb\xbf \t\r\n"
# Represents every 64-bit integer exactly, with enough scale to detect a fractional part.
_EXACT_DECIMAL_TYPE = DecimalType(38, 19)


def write_json_lines(df: DataFrame, output_dir: str) -> None:
    """Write JSON Lines to a new directory, with ISO 8601 timestamps at microsecond precision."""
    df.write.options(**_WRITE_OPTIONS).json(output_dir)


def read_json_lines(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read JSON Lines files or directories. Large files are split across tasks."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .json(list(map(escape_glob, paths)))
    )


def read_json_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read JSON Lines or JSON array files, detecting the layout from the first character.

    Integers may be written as decimals, as DataFrame libraries do for columns with nulls. They
    are never converted to doubles, and a non-zero fractional part fails the read. Array files are
    not splittable, so each is read by a single task.
    """
    fs = HadoopFileSystem(spark)
    array_paths = {
        path
        for path in paths
        if fs.read(path, 4096).lstrip(_BOM_AND_WHITESPACE).startswith(b"[")
    }
    int_cols = [
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ]
    read_schema = build_schema(schema, **dict.fromkeys(int_cols, _EXACT_DECIMAL_TYPE))
    exprs = [
        _build_integer_cast_expr(f.name, f.dataType) if f.name in int_cols else f.name
        for f in schema
    ]
    dfs = [
        spark.read.schema(read_schema)
        .options(multiLine=multi_line, **_READ_OPTIONS)
        .json(sorted(map(escape_glob, layout_paths)))
        .selectExpr(*exprs)
        for multi_line, layout_paths in (
            (False, set(paths) - array_paths),
            (True, array_paths),
        )
        if layout_paths
    ]
    return reduce(DataFrame.union, dfs) if dfs else read_json_lines(spark, [], schema)


def _build_integer_cast_expr(column: str, data_type: IntegralType) -> str:
    cast_expr = f"try_cast({column} AS {data_type.simpleString()})"
    error_message = f"""format_string(
        '[MALFORMED_RECORD] {column} is no {data_type.simpleString()} while reading file %s.',
        _metadata.file_path
    )"""
    is_lossless = (
        f"CAST({cast_expr} AS {_EXACT_DECIMAL_TYPE.simpleString()}) <=> {column}"
    )
    return f"IF({is_lossless}, {cast_expr}, raise_error({error_message})) AS {column}"
