"""The raw tables that collectors deliver, read with their declared schemas."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ticketlens.errors import MissingDataset
from ticketlens.operators.versions import get_latest_fetch
from ticketlens.schemas import RAW_SCHEMAS
from ticketlens.sources.files import HadoopFileSystem, escape_glob

# Deduplication keys for tables whose records are immutable but may be delivered more than once.
_DEDUP_KEYS = {
    "satisfaction_ratings": "id",
    "ticket_pages": "page_id",
    "request_log": "request_id",
}
MAX_BYTES_PER_BATCH = 16 * 2**30


class RawTables:
    """A directory of raw tables, each a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return HadoopFileSystem(self.spark).exists(f"{self.folder}/{table}.parquet")

    def edition(self, table: str) -> str:
        """Return a short fingerprint that changes when the table's files change."""
        fs = HadoopFileSystem(self.spark)
        path = f"{self.folder}/{table}.parquet"
        metadata = (
            sorted(self.rows(table).inputFiles()),
            fs.size(path),
            fs.modified(path),
        )
        return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]

    def columns(self, table: str) -> list[str]:
        """Return the columns in the table's files. Missing declared columns are read as null."""
        return self.spark.read.parquet(self._pattern(table)).columns

    def rows(self, table: str) -> DataFrame:
        """Read all raw rows, including duplicates and earlier versions."""
        return self.spark.read.schema(RAW_SCHEMAS[table]).parquet(self._pattern(table))

    def current(self, table: str) -> DataFrame:
        """Read the deduplicated table, keeping the latest fetch of each versioned record."""
        df = self.rows(table)
        if table in _DEDUP_KEYS:
            return df.dropDuplicates([_DEDUP_KEYS[table]])
        return get_latest_fetch(df) if "fetched_at" in RAW_SCHEMAS[table].names else df

    def stream(
        self, table: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a stream, processing any backlog in size-limited micro-batches."""
        if not self.has(table):
            raise MissingDataset(
                f"There is no table {table} under {self.folder} to stream."
            )
        reader = self.spark.readStream.schema(RAW_SCHEMAS[table])
        # The streaming file source rejects a single file's path but accepts a glob matching it.
        pattern = self._pattern("{" + table + "}")
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(pattern)

    def _pattern(self, table: str) -> str:
        return f"{escape_glob(self.folder)}/{table}.parquet"
