"""Streaming rate limit monitoring for API requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ticketlens.functions.requests import (
    WINDOW_SECONDS,
    is_near_rate_limit,
    get_rate_limit,
)
from ticketlens.operators.rate_limits import classify
from ticketlens.schemas import BOOLEAN, TIMESTAMP, LONG, STRING, build_schema
from ticketlens.sources.datasets import KeyedDataset
from ticketlens.streaming.repeats import deduplicate_stream
from ticketlens.streaming.sinks import write_batches_idempotently

SLIDE_SECONDS = 10
WINDOW_KEY_SCHEMA = build_schema(
    collector_id=LONG, request_type=STRING, window_start=TIMESTAMP
)
WINDOW_COUNT_SCHEMA = build_schema(
    WINDOW_KEY_SCHEMA, calls=LONG, successful=LONG, unsafe=BOOLEAN, over_limit=BOOLEAN
)


def monitor_request_rate(requests: DataFrame, target: KeyedDataset) -> DataStreamWriter:
    """Upsert request counts per one-minute sliding window, flagging any near or over the limit."""
    window = F.window("ts", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds")
    classified = classify(requests).select(
        "request_id", "collector_id", "request_type", "ts", "succeeded"
    )
    counts = (
        deduplicate_stream(classified, ["request_id"])
        .groupBy("collector_id", "request_type", window)
        .agg(F.expr("count(*) AS calls"), F.expr("count_if(succeeded) AS successful"))
        .withColumn("minute_limit", get_rate_limit())
        .withColumn("unsafe", is_near_rate_limit("successful"))
        .selectExpr(
            "*",
            "window.start AS window_start",
            "successful > minute_limit AS over_limit",
        )
    )
    return write_batches_idempotently(
        counts.select(WINDOW_COUNT_SCHEMA.names), target, target.upsert
    )
