"""Parquet and JSON datasets with atomic overwrites and appends."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlens.errors import MissingDataset
from ticketlens.operators.versions import get_latest_records
from ticketlens.runtime import is_readable
from ticketlens.sources.commits import Commit, CommitFolder
from ticketlens.sources.files import HadoopFileSystem, escape_glob
from ticketlens.sources.json_records import (
    read_json_files,
    read_json_lines,
    write_json_lines,
)

# A keyed table is rewritten only once its deltas reach this fraction of the snapshot size.
_COMPACTION_RATIO = 0.25


class Dataset:
    """A dataset with a declared schema, stored under one path.

    Files written to the path by external tools are included until the first overwrite. Writes
    may include extra columns, such as each row's merge action; ``read`` omits them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        if file_format not in ("parquet", "json"):
            raise ValueError(
                f"Unknown format {file_format!r}; choose 'parquet' or 'json'."
            )
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self.commits = CommitFolder(spark, path)
        self.path = self.commits.path

    def exists(self) -> bool:
        """Return whether the path has a commit, even an empty one, or external data files."""
        return bool(self.commits.live() or self._loose_files())

    def is_readable(self) -> bool:
        """Return whether the dataset exists and is fully readable. Scans the data."""
        return self.exists() and is_readable(self.read())

    def create_if_missing(self, df: DataFrame | None = None) -> None:
        """Create the dataset if it does not exist, from ``df`` if given and empty otherwise."""
        if self.exists():
            return
        if df is None:
            self.clear()
        else:
            self.replace(df)

    def clear(self) -> None:
        """Commit an empty snapshot."""
        self.commits.publish(lambda commit_dir: None)

    def read(self) -> DataFrame:
        """Read the current version. Later commits do not affect the returned DataFrame."""
        live = self.commits.live()
        external_files = [] if live and live[0].kind == "full" else self._loose_files()
        if not live and not external_files:
            raise MissingDataset(
                f"No {self.file_format} dataset at {self.path}; write it first."
            )
        dirs = [commit.path for commit in live]
        if external_files and self.file_format == "json":
            external_df = read_json_files(self.spark, external_files, self.schema)
            return (
                external_df.unionByName(self._scan(dirs, self.schema))
                if dirs
                else external_df
            )
        return self._scan(external_files + dirs, self.schema)

    def replace(self, df: DataFrame, tag: str = "run") -> DataFrame:
        """Overwrite the dataset with ``df`` and return the rows read back from storage."""
        return self._publish(df, "full", tag)

    def append(self, df: DataFrame, tag: str = "run") -> DataFrame:
        """Append ``df`` and return only the appended rows, read back from storage."""
        return self._publish(df, "part", tag)

    def _publish(self, df: DataFrame, kind: str, tag: str) -> DataFrame:
        def write(commit_dir: str) -> None:
            if self.file_format == "json":
                write_json_lines(df, commit_dir)
            else:
                df.write.parquet(commit_dir)

        return self._scan([self.commits.publish(write, kind, tag)], df.schema)

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if self.file_format == "json":
            return read_json_lines(self.spark, paths, schema)
        return self.spark.read.schema(schema).parquet(*map(escape_glob, paths))

    def _loose_files(self) -> list[str]:
        fs = HadoopFileSystem(self.spark)
        if fs.is_file(self.path):
            return [self.path]
        return fs.glob(self.path, f"[^_.]*.{self.file_format}*")


class KeyedDataset(Dataset):
    """A merge-on-read Parquet dataset with one row per non-null key and support for upserts.

    An upsert writes only the changed rows as a delta, which readers merge with the last snapshot.
    Once ``max_parts`` deltas accumulate they are compacted into one. The table is rewritten only
    when the deltas are large relative to the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_parts: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        snapshot, deltas = self._layers()
        if not deltas:
            return super().read()
        changes = self._changes(deltas)
        unchanged = self._scan(snapshot, self.schema).join(
            changes, self.keys, "left_anti"
        )
        return changes.unionByName(unchanged)

    def replace_sorted(self, df: DataFrame, tag: str = "run") -> DataFrame:
        """Like ``replace``, but sort by key so that key filters can skip most files."""
        partitioned = df.repartitionByRange(*self.keys)
        return self.replace(partitioned.sortWithinPartitions(*self.keys), tag)

    def upsert(self, df: DataFrame, tag: str = "run") -> DataFrame:
        """Upsert ``df``, whose keys must be unique, and return its rows read back from storage."""
        if not self.exists():
            return self.replace(df, tag)
        written = self.append(df, tag)
        snapshot, deltas = self._layers()
        if len(deltas) >= self.max_parts:
            size = HadoopFileSystem(self.spark).size
            if sum(size(d.path) for d in deltas) < _COMPACTION_RATIO * sum(
                map(size, snapshot)
            ):
                self._publish(self._changes(deltas), "folded", tag)
            else:
                self.replace_sorted(self.read(), tag)
        return written

    def _layers(self) -> tuple[list[str], list[Commit]]:
        """Return the paths of the last snapshot and the delta commits that follow it."""
        live = self.commits.live()
        if live and live[0].kind == "full":
            return [live[0].path], live[1:]
        return self._loose_files(), live

    def _changes(self, deltas: Sequence[Commit]) -> DataFrame:
        delta_dfs = [
            self._scan([delta.path], self.schema).selectExpr(
                "*", f"{delta.number} AS _commit"
            )
            for delta in deltas
        ]
        changes = reduce(DataFrame.union, delta_dfs)
        if len(deltas) > 1:
            changes = get_latest_records(changes, self.keys, ["_commit"])
        return changes.drop("_commit")
