"""Partitioned Parquet tables with atomic multi-table batch commits, for incremental jobs.

Every table is partitioned by ``batch``. A commit records the last valid batch id and the job's
progress, so a batch that fails at any point can be retried under a new id. Reads rely on Spark's
partition pruning and Parquet statistics; individual files are not tracked.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.sources.checkpoints import new_scratch_dir
from shoplens.sources.commits import CommitLog

logger = logging.getLogger(__name__)

Partitions = Iterable[date | str]


@dataclass(frozen=True)
class Table:
    """A table definition: its name and the DDL schema of its stored rows.

    ``partition`` is a partition column name and the SQL expression that derives its date value.
    For tables of change records, ``merge`` resolves them to the current rows on read. If
    ``fold_every`` is set, the table is compacted to its current rows after that many batches.
    """

    name: str
    schema: str
    partition: tuple[str, str] | None = None
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    fold_every: int | None = None


class BatchStore:
    """The tables in a folder as of its latest commit, plus this instance's uncommitted writes.

    If no folder is given, the store is created in a new shared scratch directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_dir(spark)
        self._log = CommitLog(spark, self.folder)
        state = self._log.state
        self.progress: dict[str, str | int] = state.get("progress", {})
        self._last: int = state.get("last", 0)
        self._failed: list[int] = state.get("failed", [])
        # Table name -> (current root directory, id of the batch that created it).
        self._roots: dict[str, tuple[str, int]] = state.get("roots", {})

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._log.version

    def committed(self) -> "BatchStore":
        """Return a snapshot of the store that excludes uncommitted writes."""
        return BatchStore(self.spark, self.folder)

    def partitions(self, table: Table) -> list[str]:
        """List the values of a table's existing partition directories, as strings."""
        if table.name not in self._roots:
            return []
        dir_names = self._log.files.children(self._roots[table.name][0])
        return sorted(name.partition("=")[2] for name in dir_names if "=" in name)

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read a table's current rows, optionally limited to the given partitions."""
        return table.merge(self.changes(table, partitions))

    def changes(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read the unmerged change records, for callers that filter before merging."""
        if table.name not in self._roots:
            return self._nothing(table)
        root = self._roots[table.name][0]
        if partitions is None:
            paths = [root]
        else:
            requested_paths = {
                f"{root}/{table.partition[0]}={value}" for value in partitions
            }
            paths = sorted(filter(self._log.files.exists, requested_paths))
        if not paths:
            return self._nothing(table)
        return (
            self.spark.read.schema(f"{table.schema}, batch bigint")
            .option("basePath", f"{self.folder}/{root}")
            .parquet(*[f"{self.folder}/{path}" for path in paths])
            .filter((F.col("batch") <= self._last) & ~F.col("batch").isin(self._failed))
            .select(*StructType.fromDDL(table.schema).names)
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, selecting and casting columns to match its schema."""
        if table.name not in self._roots:
            self._roots[table.name] = (
                f"{table.name}/{self._log.new_name()}",
                self._batch,
            )
        root, first_batch = self._roots[table.name]
        fields = StructType.fromDDL(table.schema)
        partition_cols = (
            {table.partition[0]: F.expr(table.partition[1])} if table.partition else {}
        )
        (
            df.select(*[F.col(field.name).cast(field.dataType) for field in fields])
            .withColumns({**partition_cols, "batch": F.lit(self._batch)})
            .hint("rebalance", *partition_cols)
            .write.parquet(
                f"{self.folder}/{root}",
                mode="append",
                partitionBy=[*partition_cols, "batch"],
            )
        )
        if table.fold_every and self._batch - first_batch >= table.fold_every:
            self.fold(table)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table by writing the rows to a new root directory."""
        self._roots.pop(table.name, None)
        self.append(table, df)

    def fold(self, table: Table) -> None:
        """Compact a table, rewriting its many small change files as its current rows."""
        self.replace(table, self.read(table))

    def commit(self, **progress: str | int) -> None:
        """Atomically commit all pending writes together with the job's progress."""
        self.progress.update(progress)
        state = {"last": self._last, "failed": self._failed, "roots": self._roots}
        self._log.commit({"progress": self.progress, **state})
        vars(self).pop("_batch", None)
        logger.info(
            "committed batch %d of %s: %s", self.version, self.folder, self.progress
        )

    def superseded(self) -> list[str]:
        """List the directories of old table versions, which can be deleted once no longer read.

        They still contain data that has since been erased, such as the fields of closed accounts.
        """
        return [
            f"{self.folder}/{name}/{version}"
            for name, (root, _) in CommitLog(self.spark, self.folder)
            .state.get("roots", {})
            .items()
            for version in sorted(self._log.files.children(name))
            if f"{name}/{version}" < root
        ]

    @cached_property
    def _batch(self) -> int:
        """Claim the next unused batch id, marking ids left by earlier attempts as failed."""
        self._last += 1
        while self._log.files.exists(f"_attempts/{self._last}"):
            self._failed.append(self._last)
            self._last += 1
        self._log.files.write(f"_attempts/{self._last}", "")
        return self._last

    def _nothing(self, table: Table) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins on it.
        return self.spark.createDataFrame([], table.schema).limit(0)
