"""Atomic commits that never overwrite or delete existing data.

Data is written to new directories, then a small versioned JSON commit file lists the directories
that are live. A job that fails before committing has no effect on readers. Each directory supports
one writer at a time.
"""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """Small-file I/O and directory listings under a root path on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._system.exists(self._new_path(self._root, name))

    def children(self, name: str) -> list[str]:
        """List the entry names in a subdirectory."""
        statuses = self._system.listStatus(self._new_path(self._root, name))
        return [status.getPath().getName() for status in statuses]

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._system.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._new_path(self._root, name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def reveal(self, staging_name: str, final_name: str) -> None:
        """Rename a staged file or directory to its final name, which must not already exist."""
        source, target = (
            self._new_path(self._root, path) for path in (staging_name, final_name)
        )
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(source, target):
            raise RuntimeError(
                f"could not create {target}; is another job writing there?"
            )


class CommitLog:
    """A directory's versioned commit log. Initially ``version`` is 0 and ``state`` is empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.files = Folder(spark, path)
        self.version = self._latest_version()
        self.state: dict = (
            json.loads(self.files.read(_commit_path(self.version)))
            if self.version
            else {}
        )

    def new_name(self) -> str:
        """Return a unique name for the next commit's data, avoiding those of failed attempts."""
        return f"{self.version + 1:09d}-{uuid.uuid4().hex[:8]}"

    def commit(self, state: dict) -> None:
        """Atomically publish a new state."""
        staging_name = f"_commits/{self.new_name()}.draft"
        self.files.write(staging_name, json.dumps(state))
        self.files.reveal(staging_name, _commit_path(self.version + 1))
        self.version, self.state = self.version + 1, state

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are consecutive, so there is no need to list them all.
        """
        version, step = 0, 1
        while step:
            if self.files.exists(_commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _commit_path(version: int) -> str:
    return f"_commits/{version:09d}.json"
