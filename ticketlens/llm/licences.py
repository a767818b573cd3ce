"""Licence detection by matching digests of canonicalised text.

The canonical form ignores what the SPDX matching guidelines treat as insignificant: case,
whitespace, punctuation, copyright lines and equivalent spellings. Any other difference in wording
prevents a match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.licence_texts import LONG_TEXT_DIGESTS, get_known_licences
from ticketlens.llm.tables import prepare_lookup, row_hash, to_valid_utf8
from ticketlens.schemas import STRING, build_schema, create_small_dataframe

# Spelling variants (whole words or substrings) mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "artefact": "artifact",
    "calibre": "caliber",
    "centre": "center",
    "copyright owner": "copyright holder",
    "dgement": "dgment",
    "elled": "eled",
    "elling": "eling",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "iz": "is",
    "labour": "labor",
    "licenc": "licens",
    "logue": "log",
    "merchantib": "merchantab",
    "offence": "offense",
    "practis": "practic",
    "programme": "program",
    "signalling": "signaling",
    "whilst": "while",
    "willful": "wilful",
    "yz": "ys",
}
# Matches a copyright line, including any leading comment markers and trailing "all rights
# reserved". Does not match prose that happens to wrap before the word "copyright".
_COPYRIGHT_LINE_PATTERN = (
    r"(?m)^[^\p{L}\p{N}©(\r\n]*+"
    r"(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[{])|©|\(c\)[ \t]*+\d{4}).*+"
    r"(?:\r?\n[^\p{L}\r\n]*+all rights reserved)?"
)
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]+"


def scan_licences(docs: DataFrame, catalogue_df: DataFrame | None = None) -> DataFrame:
    """Detect licences and return ``doc_id, canonical_sha256, licence, notices`` per document.

    ``licence`` is set if the entire text matches a catalogue entry. ``notices`` is a sorted list
    of the licences whose text or notice matches an entire line. ``catalogue_df`` has the columns
    ``licence, text``; if several licences share a canonical text, the first by name is used.

    Texts are never truncated. Null text is treated as empty, and text that is empty after
    normalisation matches nothing. Null ids are treated like any other id. Rows are deduplicated
    on id and text. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    digests_df = prepare_lookup(build_licence_digests(docs.sparkSession, catalogue_df))
    candidates_df = (
        docs.select(
            "doc_id", row_hash(["doc_id", "text"]), _normalize_lines().alias("lines")
        )
        .selectExpr(
            "doc_id",
            "row_hash",
            "posexplode(array_prepend(lines, array_join(lines, ''))) AS (line, canonical)",
        )
        .withColumn("digest", _canonical_digest("canonical"))
    )
    return (
        candidates_df.join(digests_df, "digest", "left")
        .filter("line = 0 OR licence IS NOT NULL")
        .groupBy("doc_id", "row_hash")
        .agg(
            F.expr("max(digest) FILTER (WHERE line = 0) AS canonical_sha256"),
            F.expr("max(licence) FILTER (WHERE line = 0) AS licence"),
            F.expr(
                "sort_array(collect_set(licence) FILTER (WHERE line > 0)) AS notices"
            ),
        )
        .drop("row_hash")
    )


def build_licence_digests(
    spark: SparkSession, catalogue_df: DataFrame | None = None
) -> DataFrame:
    """Return ``digest, licence`` for each canonical text in the catalogue (built-in by default)."""
    if catalogue_df is None:
        texts_df = create_small_dataframe(
            spark, get_known_licences(), build_schema(licence=STRING, text=STRING)
        )
        precomputed_df = create_small_dataframe(
            spark,
            LONG_TEXT_DIGESTS.items(),
            build_schema(digest=STRING, licence=STRING),
        )
        return build_licence_digests(spark, texts_df).union(precomputed_df)
    return (
        catalogue_df.select(
            "licence", F.array_join(_normalize_lines(), "").alias("canonical")
        )
        .filter("canonical != ''")
        .groupBy(_canonical_digest("canonical").alias("digest"))
        .agg(F.min("licence").alias("licence"))
    )


def _normalize_lines() -> Column:
    """Split the text into lower-case alphanumeric lines, leaving copyright lines empty."""
    text = F.regexp_replace(F.lower(to_valid_utf8()), _COPYRIGHT_LINE_PATTERN, "")
    text = F.regexp_replace(
        F.replace(text, F.lit("&"), F.lit("and")), _NON_ALPHANUMERIC_PATTERN, ""
    )
    return F.split(text, "\n")


def _canonical_digest(column: str) -> Column:
    """Normalise spelling variants and return the SHA-256 digest.

    Apply this after joining lines, because a variant may span a line break.
    """
    text = F.col(column)
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        variant = variant.replace(" ", "")
        canonical = canonical.replace(" ", "")
        if variant.startswith(canonical):
            # With spaces removed, the next word may repeat the suffix, as in "programme means".
            suffix = variant.removeprefix(canonical)
            text = F.regexp_replace(text, f"{canonical}(?:{suffix})++", canonical)
        else:
            text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.sha2(text, 256)
