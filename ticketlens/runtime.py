"""Spark session setup and helpers for checkpointing, caching and concurrent actions."""

import atexit
import logging
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ticketlens.errors import TicketLensError

log = logging.getLogger(__name__)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Ticket text compresses well and is costly to clean, so use all cores even for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SPARK_ERRORS = (Py4JJavaError, PySparkException)
# Substrings of Spark read errors that indicate a missing or corrupt file. Other errors, such as
# connection refused or permission denied, say nothing about the file and may be transient.
_MISSING_OR_CORRUPT_MARKERS = (
    *(
        "FileNotFoundException",
        "PATH_NOT_FOUND",
        "UNABLE_TO_INFER_SCHEMA",
        "ChecksumException",
    ),
    *("MALFORMED_RECORD", "JsonParseException", "JsonEOFException", "MappingException"),
    *(
        "is not a Parquet file",
        "corrupted file",
        "TProtocolException",
        "DATA_TYPE_MISMATCH",
    ),
    *("ZipException", "Unexpected end of input stream"),
)
_MIN_SLOW_ROWS_PER_TASK = 100
_MAX_SLOW_ROWS_PER_TASK = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Every job also accepts your own session."""
    builder = SparkSession.builder.appName("ticketlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    If that is unset, a cluster takes ``fallback`` for the rest of the session. Only a local
    session makes a temporary folder, which is removed when the process ends.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    checkpoint_dir = checkpoint_dir or (
        _create_temp_dir() if is_local(spark) else fallback
    )
    if not checkpoint_dir:
        raise TicketLensError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate every row by writing to the no-op sink."""
    rows.write.format("noop").mode("append").save()


def is_missing_or_corrupt(error: Exception) -> bool:
    """Return whether a read error indicates a missing or corrupt file, not an access failure."""
    error_text = f"{error} {getattr(error, '_stackTrace', '')}"
    return any(marker in error_text for marker in _MISSING_OR_CORRUPT_MARKERS)


def is_readable(rows: DataFrame) -> bool:
    """Return whether all source files of ``rows`` exist and parse. Other errors are re-raised."""
    try:
        force_evaluation(rows)
    except SPARK_ERRORS as error:
        if not is_missing_or_corrupt(error):
            raise
        log.warning("Unreadable input: %.500s", error)
        return False
    return True


def repartition_by_row_count(rows: DataFrame, key: str) -> DataFrame:
    """Size partitions by row count for a step that takes milliseconds per row. Triggers a count.

    Adaptive query execution sizes partitions by bytes, which would give such a step too few tasks.
    """
    row_count = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = row_count // _MAX_SLOW_ROWS_PER_TASK
    max_partitions = row_count // _MIN_SLOW_ROWS_PER_TASK
    return rows.repartition(
        max(1, min_partitions, min(parallelism, max_partitions)), key
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    ``at_once`` limits concurrency; by default, all actions run at the same time.
    """
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="ticketlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
