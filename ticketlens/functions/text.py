"""PII masking and free-text normalisation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \w and \b treat combining marks as letters, so word boundaries are defined explicitly. The
# literal U+10400, already a letter, makes Java's lookbehind step over whole code points.
_WORD_CHAR = r"[\p{L}\p{N}_" + "\U00010400]"
_WORD_BOUNDARY = (
    f"(?:(?={_WORD_CHAR})(?<!{_WORD_CHAR})|(?!{_WORD_CHAR})(?<={_WORD_CHAR}))"
)
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# Email addresses, Brazilian phone numbers, personal (CPF) and company (CNPJ) tax IDs and
# card numbers. Each match is replaced with its PII type in brackets.
PII_PATTERNS = {
    "EMAIL": r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b",
    "PHONE": r"(\+55\s?)?(\(?\d{2}\)?\s?)?\d{4,5}[-.\s]?\d{4}",
    "CPF": r"\d{3}\.?\d{3}\.?\d{3}-?\d{2}",
    "CNPJ": r"\d{2}\.?\d{3}\.?\d{3}/?\d{4}-?\d{2}",
    "CARD": r"\b\d{4}[\s-]?\d{4}[\s-]?\d{4}[\s-]?\d{4}\b",
}
URL_PATTERN = r"https?://[!$-_a-z]+"

# The phone pattern matches any eight consecutive digits, so it mislabels card numbers and
# unformatted tax IDs unless it is applied last.
STANDARD_ORDER = ("EMAIL", "PHONE", "CPF", "CNPJ", "CARD")
SPECIFIC_FIRST_ORDER = ("EMAIL", "CARD", "CNPJ", "CPF", "PHONE")

# Two cheap prefilters that every numeric PII match passes. The first rules out most strings, and
# the second rules out most start positions in the rest.
_LONG_NUMBER_PATTERN = r"(?U)\d\d\d[\d\s./-]{5}"
_NUMBER_START = r"(?=[\d+(])"
# Java skips non-digits even faster when a pattern starts with a single unquantified digit.
_DIGIT_PREFIX_REWRITES = {
    r"\d{2}": r"\d\d",
    r"\d{3}": r"\d\d\d",
    r"\b\d{4}": rf"\d(?<!{_WORD_CHAR}\d)\d\d\d",
}

# Within a run of local-part characters, the email pattern matches from every word boundary or from
# none. To keep matching linear, start only at the beginning of a run or the end of the previous
# match, and try only the first boundary. Only runs followed by "@" are searched for that boundary.
# The capture group holds the characters before it.
_EMAIL_START_PATTERN = rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G)(?={_EMAIL_LOCAL_CHAR}++@)(?>({_EMAIL_LOCAL_CHAR}*?)\b)"

_SYMBOLS_AND_SPACES = r"[^\p{L}\p{N}_.,!?;:()\[\]{}\-]+"


def mask_pii(column: Column | str, order: Sequence[str] = STANDARD_ORDER) -> Column:
    """Replace PII with placeholders such as ``[EMAIL]``, applying the patterns in ``order``.

    Null becomes an empty string. Unmatched text is unchanged.
    """
    text = F.coalesce(column, F.lit(""))
    numeric_pii_types = [pii_type for pii_type in order if pii_type != "EMAIL"]
    return (
        F.when(text.contains("@"), _mask(text, order))
        .when(text.rlike(_LONG_NUMBER_PATTERN), _mask(text, numeric_pii_types))
        .otherwise(text)
    )


def count_pii_replacements(
    original_col: str, masked_col: str, pii_type: str | None = None
) -> Column:
    """Count the replacements made by ``mask_pii`` for one PII type, or for all types by default.

    No pattern matches a bracket, so the increase in placeholders equals the number of
    replacements. This avoids running the patterns a second time.
    """
    placeholder = f"[{pii_type}]" if pii_type else "["

    def count_placeholder_bytes(column: str) -> str:
        return f"coalesce(octet_length({column}) - octet_length(replace({column}, '{placeholder}')), 0)"

    return F.expr(
        f"int(({count_placeholder_bytes(masked_col)} - {count_placeholder_bytes(original_col)}) DIV {len(placeholder)})"
    )


def mask_urls(column: Column | str) -> Column:
    """Replace URLs with ``[URL]``."""
    return F.regexp_replace(column, URL_PATTERN, "[URL]")


def normalize_nfkd(text: Column) -> Column:
    """Apply Unicode NFKD normalisation to non-null text using Spark's bundled ICU library.

    Spark treats the call as non-deterministic, so it never re-evaluates it in a filter. However,
    the result must be selected as a column before it is used in a join or an aggregate.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    compatibility = F.lit(True)
    return F.java_method(normalizer, F.lit("decompose"), text, compatibility)


def clean_text(column: Column | str, *, strip_marks: bool = False) -> Column:
    """Mask PII, apply NFKD normalisation, mask URLs, remove symbols and collapse whitespace.

    Accents count as symbols, so ``não`` becomes ``na o``, or ``nao`` with ``strip_marks``.
    Case is preserved, HTML is not parsed, and the result is never null.
    """
    text = normalize_nfkd(mask_pii(column))
    if strip_marks:
        text = F.regexp_replace(text, r"\p{M}+", "")
    return F.trim(F.regexp_replace(mask_urls(text), _SYMBOLS_AND_SPACES, " "))


def _mask(text: Column, pii_types: Sequence[str]) -> Column:
    for pii_type in pii_types:
        pattern = f"(?U){_build_optimized_pattern(pii_type)}".replace(
            r"\b", _WORD_BOUNDARY
        )
        text = F.regexp_replace(
            text, pattern, f"$1[{pii_type}]" if pii_type == "EMAIL" else f"[{pii_type}]"
        )
    return text


def _build_optimized_pattern(pii_type: str) -> str:
    """Return a faster regex that finds the same matches as the PII type's pattern."""
    pattern = PII_PATTERNS[pii_type]
    for prefix, optimized_prefix in _DIGIT_PREFIX_REWRITES.items():
        if pattern.startswith(prefix):
            return optimized_prefix + pattern.removeprefix(prefix)
    return (_EMAIL_START_PATTERN if pii_type == "EMAIL" else _NUMBER_START) + pattern
