"""Request types and rate limits for the help-desk API."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Requests allowed per minute per collector, by request type.
RATE_LIMITS_PER_MINUTE = {
    "ticket_create": 160,
    "ticket_update": 160,
    "tickets_list": 100,
    "contacts_list": 100,
    "ticket_get": 50,
    "contact_get": 100,
    "agents_list": 100,
    "satisfaction_ratings": 100,
    "other": 100,
}
WINDOW_SECONDS = 60
# Further requests are unsafe once usage reaches this percentage of the rate limit.
SAFETY_THRESHOLD_PERCENT = 80


def classify_request(
    endpoint_col: str = "endpoint", method_col: str = "method"
) -> Column:
    """Classify a request by its endpoint prefix and HTTP method, ignoring case."""
    return F.expr(rf"""CASE
        WHEN {endpoint_col} RLIKE '(?i)^tickets' THEN CASE
            WHEN {method_col} RLIKE r'(?i)^POST\z' THEN 'ticket_create'
            WHEN {method_col} RLIKE r'(?i)^(PUT|PATCH)\z' THEN 'ticket_update'
            WHEN contains({endpoint_col}, '/') THEN 'ticket_get'
            ELSE 'tickets_list'
        END
        WHEN {endpoint_col} RLIKE '(?i)^contacts' THEN
            IF(contains({endpoint_col}, '/'), 'contact_get', 'contacts_list')
        WHEN {endpoint_col} RLIKE '(?i)^agents' THEN 'agents_list'
        WHEN {endpoint_col} RLIKE '(?i)^surveys' THEN 'satisfaction_ratings'
        ELSE 'other'
    END""")


def get_rate_limit(column: str = "request_type") -> Column:
    """Return the per-minute rate limit for a request type."""
    map_entries = ", ".join(
        f"'{name}', {limit}" for name, limit in RATE_LIMITS_PER_MINUTE.items()
    )
    return F.expr(f"map({map_entries})[{column}]")


def is_successful(column: str = "http_status") -> Column:
    """Return whether a request got a non-error response. Only these requests consume quota."""
    return F.expr(f"coalesce({column} < 400, false)")


def is_near_rate_limit(count_col: str, limit_col: str = "minute_limit") -> Column:
    """Return whether a request count has reached the safety threshold for its rate limit."""
    return F.expr(f"100 * {count_col} >= {SAFETY_THRESHOLD_PERCENT} * {limit_col}")


def quota_header(column: str) -> Column:
    """Parse a quota header, returning null unless it is an integer that fits in 64 bits."""
    return F.expr(
        rf"try_cast(IF({column} RLIKE r'^ *[+-]?[0-9]+ *\z', {column}, NULL) AS BIGINT)"
    )
