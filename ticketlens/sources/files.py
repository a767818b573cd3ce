"""File system operations not covered by Spark's readers and writers."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Access to local disk, HDFS or an object store using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file rather than a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``directory`` that match ``pattern``."""
        fs, hadoop_path = self._locate(f"{escape_glob(directory)}/{pattern}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def names(self, directory: str) -> list[str]:
        """List the names in a directory, if it exists, fetching them from the JVM in one call."""
        fs, hadoop_path = self._locate(directory)
        if not fs.isDirectory(hadoop_path):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.listStatus(hadoop_path)
        )
        joined = self._jvm.scala.Predef.genericWrapArray(paths).mkString("/\n")
        return [path.rpartition("/")[2] for path in joined.split("/\n") if path]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def modified(self, path: str) -> int:
        """Return the modification time of a file or directory in epoch milliseconds."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def read(self, path: str, max_bytes: int | None = None) -> bytes:
        """Read a small file in full, or the first ``max_bytes`` of any file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                stream.readNBytes(max_bytes) if max_bytes else stream.readAllBytes()
            )
        finally:
            stream.close()

    def create(self, path: str, content: bytes = b"") -> None:
        """Create a file and its parent directories. Fails if the file already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file within the same file system."""
        fs, hadoop_path = self._locate(path)
        if not fs.rename(hadoop_path, self._path_class(new_path)):
            raise OSError(f"Could not rename {path} to {new_path}.")

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
