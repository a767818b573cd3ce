"""Mappings for help-desk status and rating codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticket status codes and their names.
STATUS_NAMES = {
    2: "Open",
    3: "Pending",
    4: "Resolved",
    5: "Closed",
    6: "Waiting on Customer",
    7: "Waiting on Third Party",
}
RESOLVED = 4
# There is no "reopened" status code, so effort and churn metrics use Closed as a proxy.
REOPENED = 5

# Rating code -> (label, 1-5 score), for the seven-point scale followed by the legacy scale.
RATING_CODES = {
    103: ("Extremely Happy", 5),
    102: ("Very Happy", 5),
    101: ("Happy", 4),
    100: ("Neutral", 3),
    -101: ("Unhappy", 2),
    -102: ("Very Unhappy", 1),
    -103: ("Extremely Unhappy", 1),
    1: ("Happy", 4),
    2: ("Neutral", 3),
    3: ("Unhappy", 2),
}
MAIN_QUESTION = "default_question"


def status_name(column: str) -> Column:
    """The name of a status code; ``Unknown (9)`` or ``Unknown (null)`` where it has none."""
    default_sql = f"'Unknown (' || coalesce(string({column}), 'null') || ')'"
    return _map_values(column, STATUS_NAMES, default_sql)


def status_code(column: str) -> Column:
    """Map a status name to its code, or null if the name is unknown."""
    return _map_values(column, {name: code for code, name in STATUS_NAMES.items()})


def get_main_rating(column: str) -> Column:
    """Return the main question's code from a ratings map, or null if it is missing."""
    return F.expr(f"try_element_at({column}, '{MAIN_QUESTION}')")


def rating_label(column: str) -> Column:
    """The label of an answer code: ``Unknown (999)`` for a strange code, null for no code."""
    labels = {code: label for code, (label, _) in RATING_CODES.items()}
    return _map_values(column, labels, f"'Unknown (' || string({column}) || ')'")


def rating_score(column: str) -> Column:
    """Map a rating code to a 1-5 score, or null if the code is unknown or missing."""
    return _map_values(
        column, {code: score for code, (_, score) in RATING_CODES.items()}
    )


def _map_values(column: str, mapping: Mapping, default_sql: str = "NULL") -> Column:
    when_clauses = " ".join(
        f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items()
    )
    return F.expr(f"CASE {column} {when_clauses} ELSE {default_sql} END")
