"""Atomic commits to a directory, without renaming or deleting files.

Each write goes to a new numbered subdirectory and is committed only once its marker file exists.
Failed writes are therefore invisible, a job can read the version it is overwriting, and object
stores need no atomic rename. A directory supports one writer at a time and any number of readers.
"""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from ticketlens.errors import TicketLensError
from ticketlens.sources.files import HadoopFileSystem

_COMMIT_MARKER = "_PUBLISHED"
_COMMIT_NAME_PATTERN = re.compile(r"(\d+)-(full|folded|part)-.*")


class Commit(NamedTuple):
    """A single write: a ``full`` snapshot that supersedes earlier commits, or a ``part`` delta.

    A ``folded`` commit is a compaction of all deltas since the last full snapshot.
    """

    number: int
    kind: str
    path: str


class CommitFolder:
    """The log of completed commits under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._files = HadoopFileSystem(spark)

    def history(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return list(filter(self._is_finished, self._attempts()))

    def live(self) -> list[Commit]:
        """Return the current version's commits, oldest first, without checking superseded ones."""
        commits, compacted = [], False
        for commit in reversed(self._attempts()):
            if (commit.kind == "full" or not compacted) and self._is_finished(commit):
                commits.append(commit)
                compacted = commit.kind == "folded"
                if commit.kind == "full":
                    break
        return commits[::-1]

    def superseded(self) -> list[Commit]:
        """Return the commits that new readers no longer need, for a retention policy to expire."""
        history, live = self.history(), self.live()
        return [commit for commit in history if commit not in live]

    def has(self, tag: str) -> bool:
        """Return whether a commit with this tag completed, so a retried write can be skipped."""
        return bool(self._files.glob(self.path, f"*-{tag}.*/{_COMMIT_MARKER}"))

    def publish(
        self, write: Callable[[str], None], kind: str = "full", tag: str = "run"
    ) -> str:
        """Call ``write`` on a new subdirectory, mark it as committed and return its path."""
        if self._files.is_file(self.path):
            raise TicketLensError(
                f"{self.path} is a file; put it in a folder to update it."
            )
        number = max((commit.number for commit in self._attempts()), default=0) + 1
        commit_dir = f"{self.path}/{number:08d}-{kind}-{tag}.{uuid.uuid4().hex[:8]}"
        write(commit_dir)
        self._files.create(f"{commit_dir}/{_COMMIT_MARKER}")
        return commit_dir

    def _attempts(self) -> list[Commit]:
        """Return all commits, including incomplete ones, oldest first."""
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self._files.names(self.path))
        )
        return sorted(Commit(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches)

    def _is_finished(self, commit: Commit) -> bool:
        return self._files.exists(f"{commit.path}/{_COMMIT_MARKER}")
