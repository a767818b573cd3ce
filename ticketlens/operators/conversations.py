"""Conversation metrics: first reply time and customer sentiment from first to last message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.preparation import parse_timestamps
from ticketlens.operators.threads import MESSAGE_ORDER, with_sort_keys


def conversation_outcomes(messages: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return one row per ``ticket_id`` in ``messages``, even if it has no match in ``tickets``.

    Both inputs must be unique by id, and customer messages must have a ``sentiment_label``. The
    first reply is the earliest agent message with a valid timestamp; it is measured from ticket
    creation and compared with ``fr_due_by``. Partial aggregation limits skew from mail loops.
    """
    sort_key = F.when(F.col("incoming"), F.struct(*MESSAGE_ORDER))
    threads = (
        with_sort_keys(messages)
        .groupBy("ticket_id")
        .agg(
            F.expr("count_if(incoming) AS customer_messages"),
            F.expr("count_if(NOT incoming) AS agent_messages"),
            F.expr("min(sent_at) FILTER (WHERE NOT incoming) AS replied_at"),
            F.expr(
                "count_if(incoming AND sentiment_label = 'negative') AS negative_messages"
            ),
            F.min_by("sentiment_label", sort_key).alias("first_label"),
            F.max_by("sentiment_label", sort_key).alias("last_label"),
        )
    )
    timestamps = parse_timestamps(
        tickets.selectExpr("id AS ticket_id", "created_at", "fr_due_by")
    )
    return threads.join(timestamps, "ticket_id", "left").selectExpr(
        "ticket_id",
        "customer_messages",
        "agent_messages",
        "(unix_micros(replied_at) - unix_micros(created_at)) / 3600e6 AS first_reply_hours",
        "replied_at <= fr_due_by AS reply_on_time",
        "negative_messages",
        "first_label",
        "last_label",
    )
