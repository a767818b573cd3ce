"""Validate keys, string lengths and timestamps in raw rows, and compute control totals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.tags import join_tags
from ticketlens.functions.times import parse_instant
from ticketlens.schemas import TIMESTAMP_COLUMNS


def count_violations(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Count violations per column and rule in a single scan. Nulls are never violations.

    The rules are ``repeated_key`` for duplicate ids, ``too_long`` for the columns in
    ``max_lengths``, and ``bad_time`` for non-empty timestamp strings that cannot be parsed.
    """
    counts: dict[tuple[str, str], Column] = {
        ("id", "repeated_key"): F.expr("count(id) - count(DISTINCT id)")
    }
    for column, max_length in max_lengths.items():
        text = join_tags(column) if column == "tags" else column
        counts[column, "too_long"] = F.count_if(F.length(text) > max_length)
    for column in TIMESTAMP_COLUMNS:
        if column in df.columns:
            is_invalid = F.expr(f"{column} != ''") & F.isnull(parse_instant(column))
            counts[column, "bad_time"] = F.count_if(is_invalid)

    totals_df = df.agg(
        F.expr("count(*) AS rows_checked"),
        *[count.alias(f"{column}_{rule}") for (column, rule), count in counts.items()],
    )
    stack_args = ", ".join(
        f"'{column}', '{rule}', {column}_{rule}" for column, rule in counts
    )
    return totals_df.selectExpr(
        f"stack({len(counts)}, {stack_args}) AS (column_name, rule, violations)",
        "rows_checked",
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Return each column's row count, non-null count and ``control_total`` for reconciliation.

    The total sums integers by value, booleans as 1 or 0, strings by length in code points, and
    arrays or maps by size. A mismatch in any metric means that two copies of a table differ.
    """
    templates = {"string": "length({})", "array": "size({})", "map": "size({})"}
    metrics = []
    for column, dtype in df.dtypes:
        measure = templates.get(dtype.partition("<")[0], "{}").format(column)
        total = f"sum(CAST({measure} AS DECIMAL(28, 0))) FILTER (WHERE {column} IS NOT NULL)"
        metrics.append(f"""struct(
            '{column}' AS column_name, count(*) AS records, count({column}) AS filled,
            coalesce({total}, 0) AS control_total
        )""")
    totals_df = df.selectExpr(f"array({', '.join(metrics)}) AS figures")
    return totals_df.selectExpr("inline(figures)")
