"""Mask PII in free text and audit the matches."""

from pyspark.sql import DataFrame

from ticketlens.functions.text import (
    SPECIFIC_FIRST_ORDER,
    STANDARD_ORDER,
    count_pii_replacements,
    mask_pii,
)


def mask_messages(messages: DataFrame) -> DataFrame:
    """Replace ``body_text`` with ``masked_text`` and the number of ``replacements`` made."""
    return (
        messages.withColumn("masked_text", mask_pii("body_text", SPECIFIC_FIRST_ORDER))
        .withColumn("replacements", count_pii_replacements("body_text", "masked_text"))
        .drop("body_text")
    )


def audit_pii(df: DataFrame, *columns: str) -> DataFrame:
    """Count non-null values, values with a match and total matches per column and PII type."""
    column_kinds = [(column, kind) for column in columns for kind in STANDARD_ORDER]
    counts_df = df.withColumns(
        {f"{c}_masked": mask_pii(c) for c in columns}
    ).withColumns(
        {
            f"{c}_{kind}": count_pii_replacements(c, f"{c}_masked", kind)
            for c, kind in column_kinds
        }
    )
    findings_sql = ", ".join(f"""struct(
            '{c}' AS source, '{kind}' AS kind, count({c}) AS texts,
            count_if({c}_{kind} > 0) AS texts_hit, coalesce(sum({c}_{kind}), 0) AS matches
        )""" for c, kind in column_kinds)
    return counts_df.selectExpr(f"array({findings_sql}) AS findings").selectExpr(
        "inline(findings)"
    )
