"""Jobs that analyse the log of collector requests to the help desk API."""

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators import rate_limits
from ticketlens.sources.raw import RawTables


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's type and the per-minute rate limit for that type."""
    requests_df = rate_limits.classify(
        RawTables(spark, data_dir).current("request_log")
    )
    return requests_df.select("request_id", "request_type", "minute_limit")


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request against the rolling one-minute rate limit for its collector and type."""
    return rate_limits.audit_calls(RawTables(spark, data_dir).current("request_log"))


def rate_limit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's usage by type as of its last request, and its last reported quota."""
    return rate_limits.collector_status(RawTables(spark, data_dir).rows("request_log"))
