"""Measure collectors' usage of the API's rolling rate limits from their request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.requests import (
    RATE_LIMITS_PER_MINUTE,
    WINDOW_SECONDS,
    is_near_rate_limit,
    get_rate_limit,
    quota_header,
    classify_request,
    is_successful,
)
from ticketlens.operators.skew import lookup_join, running_totals
from ticketlens.runtime import checkpoint

_WINDOW_MICROS = WINDOW_SECONDS * 1_000_000


def classify(calls: DataFrame) -> DataFrame:
    """Add each call's ``request_type``, its ``minute_limit`` and whether it ``succeeded``."""
    typed_df = calls.withColumns(
        {"request_type": classify_request(), "succeeded": is_successful()}
    )
    return typed_df.withColumn("minute_limit", get_rate_limit())


def audit_calls(calls: DataFrame) -> DataFrame:
    """Compute the quota used in the minute before each call and the wait it required.

    ``calls`` must be deduplicated. A successful call acquires a slot and releases it a minute
    later. The slots in use just before a call equal the remaining releases minus the remaining
    acquisitions, and the wait ends at the next release. Two running aggregates in reverse time
    order therefore replace a sliding window, at a cost that does not grow with burst size.
    """
    events_df = classify(calls).selectExpr(
        "collector_id",
        "request_type",
        "request_id",
        "succeeded",
        "ts",
        "explode(IF(succeeded, array(false, true), array(false))) AS is_release",
    )
    timeline_df = events_df.selectExpr(
        "collector_id",
        "request_type",
        "request_id",
        "is_release",
        f"unix_micros(ts) + IF(is_release, {_WINDOW_MICROS}, 0) AS micros",
        f"IF(is_release, unix_micros(ts) + {_WINDOW_MICROS}, NULL) AS release",
        "IF(is_release, 1, -int(succeeded)) AS slots",
    )
    totals_df = running_totals(
        timeline_df,
        ["collector_id", "request_type"],
        ["micros", "is_release", "request_id"],
        sums=["slots"],
        minima=["release"],
        descending=True,
    )
    return (
        totals_df.filter("NOT is_release")
        .withColumn("minute_limit", get_rate_limit())
        .withColumn("unsafe", is_near_rate_limit("running_slots"))
        .selectExpr(
            "request_id",
            "collector_id",
            "request_type",
            "running_slots AS prior_calls",
            "greatest(minute_limit - running_slots, 0) AS remaining",
            "unsafe",
            "IF(running_slots < minute_limit, 0, running_release - micros) / 1e6 AS wait_seconds",
        )
    )


def collector_status(calls: DataFrame) -> DataFrame:
    """Return each collector's usage per request type in the minute up to its last call.

    ``api_remaining`` and ``api_total`` are the latest valid quota headers of its successful calls.
    ``calls`` may contain duplicates.
    """
    quotas = {"api_remaining": "ratelimit_remaining", "api_total": "ratelimit_total"}
    calls = classify(calls).withColumns(
        {name: quota_header(h) for name, h in quotas.items()}
    )
    latest_quotas = [
        F.expr(
            f"max_by({q}, IF(succeeded AND {q} IS NOT NULL, (ts, request_id), NULL)) AS {q}"
        )
        for q in quotas
    ]
    collectors_df = checkpoint(
        calls.groupBy("collector_id").agg(F.expr("max(ts) AS last_ts"), *latest_quotas)
    )
    recent_usage_df = (
        lookup_join(
            calls.filter("succeeded"), collectors_df.drop(*quotas), "collector_id"
        )
        .filter(f"unix_micros(last_ts) - unix_micros(ts) <= {_WINDOW_MICROS}")
        .groupBy("collector_id", "request_type")
        .agg(F.expr("count(DISTINCT request_id) AS calls"))
    )
    return (
        collectors_df.withColumn(
            "request_type", F.explode(F.lit(list(RATE_LIMITS_PER_MINUTE)))
        )
        .withColumn("minute_limit", get_rate_limit())
        .join(recent_usage_df, ["collector_id", "request_type"], "left")
        .selectExpr(
            "collector_id",
            "request_type",
            "minute_limit",
            "last_ts",
            "coalesce(calls, 0) AS recent_calls",
            "greatest(minute_limit - coalesce(calls, 0), 0) AS remaining",
            *quotas,
        )
    )
