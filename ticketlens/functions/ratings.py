"""Parse free-text ratings into scores, NPS categories or sentiment labels.

Keywords match as case-insensitive substrings, and positive keywords are checked first, so
``Dissatisfied`` and ``not good`` count as positive. Pass ``strict=True`` to treat them as negative.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEGATED_POSITIVE_PATTERN = r"(dis|un)satisfied|not\s+(good|satisfied|great|excellent)"

# (pattern, value) rules in priority order; the first match is used.
_SCORE_RULES = (
    ("good|satisfied", 5),
    ("bad", 1),
    *((rf"^0*{score}\z", score) for score in range(1, 6)),
    ("excellent|great", 5),
    ("poor|terrible", 1),
)
_PROMOTER_CLASS_RULES = (
    (r"^0*[0-2]\z", "detractor"),
    (r"^0*3\z", "passive"),
    (r"^[0-9]+\z", "promoter"),
    ("good|satisfied|excellent|great", "promoter"),
    ("bad|poor|terrible", "detractor"),
)
_SENTIMENT_RULES = (
    (r"good|satisfied|^5\z", "positive"),
    (r"bad|^1\z", "negative"),
    ("^", "neutral"),
)


def text_score(column: str, *, strict: bool = False) -> Column:
    """Convert a free-text rating to a 1-5 score, or null if no rule matches."""
    return _match_first_rule(column, _SCORE_RULES, 1 if strict else None)


def text_promoter_class(column: str, *, strict: bool = False) -> Column:
    """Classify a free-text rating as ``promoter``, ``passive``, ``detractor`` or null.

    Numeric ratings have no upper bound.
    """
    return _match_first_rule(
        column, _PROMOTER_CLASS_RULES, "detractor" if strict else None
    )


def text_sentiment(column: str, *, strict: bool = False) -> Column:
    """Label a free-text rating ``positive`` or ``negative``, else ``neutral``. Null stays null."""
    return _match_first_rule(column, _SENTIMENT_RULES, "negative" if strict else None)


def score_sentiment(column: str) -> Column:
    """Label a score ``positive`` (>= 4), ``negative`` (<= 2) or ``neutral`` (in between)."""
    return F.expr(f"""CASE
        WHEN {column} >= 4 THEN 'positive'
        WHEN {column} > 2 THEN 'neutral'
        WHEN {column} <= 2 THEN 'negative'
    END""")


def _match_first_rule(
    column: str, rules: Sequence[tuple], negation_value: int | str | None
) -> Column:
    if negation_value is not None:
        rules = ((_NEGATED_POSITIVE_PATTERN, negation_value), *rules)
    when_clauses = [
        f"WHEN {column} RLIKE r'(?i){pattern}' THEN {value!r}"
        for pattern, value in rules
    ]
    return F.expr(f"CASE {' '.join(when_clauses)} END")
