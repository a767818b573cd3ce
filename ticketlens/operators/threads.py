"""Group messages into ordered conversation threads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.times import parse_instant
from ticketlens.operators.skew import running_totals
from ticketlens.schemas import MESSAGE_FIELDS_SCHEMA

PAGE_SIZE = 100
# Sort messages by timestamp, with missing or invalid timestamps last, and then by id.
MESSAGE_ORDER = ("undated", "sent_at", "id")


def build_threads(messages: DataFrame) -> DataFrame:
    """Return one row per ticket with its messages in order. ``messages`` must be unique by id.

    Each thread is a single array, so it must fit in one row. If a mail loop could make a thread
    too large for that, use ``paginate_threads``.
    """
    return _aggregate_messages(with_sort_keys(messages), "ticket_id")


def paginate_threads(messages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Split each thread into pages of ``page_size`` messages, numbered from 1.

    No task or row has to hold an entire thread, however long it is. Only the keys are ranked, and
    the message bodies are joined back afterwards.
    """
    df = with_sort_keys(messages)
    keys_df = df.selectExpr("ticket_id", *MESSAGE_ORDER, "1 AS messages")
    ranked_df = running_totals(keys_df, ["ticket_id"], MESSAGE_ORDER, sums=["messages"])
    pages = ranked_df.selectExpr(
        "id", f"int((running_messages - 1) DIV {page_size} + 1) AS page_no"
    )
    return _aggregate_messages(
        df.join(pages.hint("merge"), "id"), "ticket_id", "page_no"
    )


def with_sort_keys(messages: DataFrame) -> DataFrame:
    """Add the sort columns required by ``MESSAGE_ORDER``."""
    parsed_df = messages.withColumn("sent_at", parse_instant("created_at"))
    return parsed_df.selectExpr("*", "sent_at IS NULL AS undated")


def _aggregate_messages(messages: DataFrame, *keys: str) -> DataFrame:
    entry = F.struct(
        *MESSAGE_ORDER, F.struct(*MESSAGE_FIELDS_SCHEMA.names).alias("message")
    )
    return messages.groupBy(*keys).agg(
        F.expr("int(count(*)) AS message_count"),
        F.expr("min(sent_at) AS first_at"),
        F.expr("max(sent_at) AS last_at"),
        F.sort_array(F.collect_list(entry)).getField("message").alias("conversations"),
    )
