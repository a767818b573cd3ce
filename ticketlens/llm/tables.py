"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.runtime import checkpoint, default_settings
from ticketlens.sources.files import escape_glob

MAX_BROADCAST_BYTES = 32 * 2**20
_ARRAY_ELEMENT_BYTES = 32
_REPEATS_PER_ROW = 10_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(
        f"{escape_glob(str(data_dir).rstrip('/'))}/{table}.parquet"
    )


def to_valid_utf8(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a hash of ``columns`` that distinguishes rows with a null or duplicate ``doc_id``."""
    return F.xxhash64(*columns, *(F.isnull(column) for column in columns)).alias(
        "row_hash"
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches sent to Python to a few megabytes.

    The JVM and Python each hold several off-heap copies of a batch, which Spark does not track.
    """
    return default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"})


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory with shuffle file cleanup enabled.

    Shuffle files would otherwise fill the executors' disks until garbage collection removes them.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with limit_arrow_batch_size(df.sparkSession), default_settings(
        df.sparkSession, cleanup_conf
    ):
        # The cleanup setting is captured when a DataFrame is created, so create a new one.
        return checkpoint(df.select("*"))


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join, and broadcast it only if its measured size allows.

    Larger tables use a sort-merge join. The checkpoint separates the join from any upstream
    aggregation, which lets adaptive query execution split skewed partitions.
    """
    return _with_join_hint(materialise(df))


def _with_join_hint(df: DataFrame) -> DataFrame:
    row_bytes = F.lit(8 + 8 * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith("array"):
            row_bytes += (
                F.coalesce(F.array_size(name), F.lit(0)).cast("long")
                * _ARRAY_ELEMENT_BYTES
            )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return df.hint("broadcast" if total_bytes <= MAX_BROADCAST_BYTES else "merge")


def repartition_and_sort(
    df: DataFrame, keys: Sequence[str], *order: str | Column
) -> DataFrame:
    """Repartition by ``keys`` and sort each partition by ``keys``, then ``order``."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, adding a zero-based ``repeat`` index.

    Rows with large counts are spread across multiple tasks.
    """
    low_count_df = df.filter(
        f"{count_col} BETWEEN 1 AND {_REPEATS_PER_ROW}"
    ).selectExpr("*", "0L AS _first")
    high_count_df = (
        df.filter(f"{count_col} > {_REPEATS_PER_ROW}")
        .selectExpr(
            "*", f"explode(sequence(0L, {count_col} - 1, {_REPEATS_PER_ROW})) AS _first"
        )
        .repartition("_first")
    )
    last_index = f"least(_first + {_REPEATS_PER_ROW}, {count_col}) - 1"
    return low_count_df.union(high_count_df).selectExpr(
        *df.columns, f"explode(sequence(_first, {last_index})) AS repeat"
    )


def replicate_documents(
    docs: DataFrame, plan_df: DataFrame, hash_cols: Sequence[str]
) -> DataFrame:
    """Replicate or drop rows of ``docs`` according to ``plan_df``, preserving all columns.

    ``plan_df`` has one row per ``doc_id`` and ``row_hash`` (computed over ``hash_cols``), where
    ``found`` is the number of matching input rows and ``copies`` is the total number to return.
    """
    changes_df = materialise(
        plan_df.filter("found > 1 OR copies != 1").selectExpr(
            "doc_id AS plan_id", "row_hash AS plan_hash", "found", "copies"
        )
    )
    join_condition = F.expr("row_hash = plan_hash AND doc_id <=> plan_id")
    selected_df = (
        docs.select(F.struct("*").alias("row"), "doc_id", row_hash(hash_cols))
        .join(_with_join_hint(changes_df), join_condition, "left")
        .fillna(1, ["found", "copies"])
        .filter("copies > 0")
    )
    replicated_df = selected_df.filter("found = 1").selectExpr(
        "row", "explode(sequence(1, copies))"
    )
    replicated_df = replicated_df.select("row")
    if not changes_df.filter("found > 1 AND copies > 0").isEmpty():
        deduplicated_df = selected_df.filter("found > 1").dropDuplicates(
            ["doc_id", "row_hash"]
        )
        replicated_df = replicated_df.union(
            replicate_rows(deduplicated_df, "copies").select("row")
        )
    return replicated_df.select("row.*")
