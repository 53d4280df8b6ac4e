"""Versioned storage for a job's outputs."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.checks import require
from shoplens.sources.checkpoints import new_scratch_dir
from shoplens.sources.commits import CommitLog

logger = logging.getLogger(__name__)


class OutputFolder:
    """A directory of named outputs, each versioned in its own subdirectory.

    Each write creates a new version, which atomically replaces the previous one once complete.
    A job can therefore be rerun, even after a failure, without duplicating rows or affecting
    concurrent readers. If no path is given, a new shared scratch directory is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or new_scratch_dir(spark)

    def location(self, name: str) -> str:
        """Return the path of an output's current version."""
        commit_log = CommitLog(self.spark, f"{self.path}/{name}")
        require(commit_log.version > 0, f"{self.path} has no output {name!r}")
        return f"{self.path}/{name}/{commit_log.state['folder']}"

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.spark.read.parquet(self.location(name))

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps avoid recomputing it."""
        # Rebalance to write few files per partition while still splitting skewed ones across tasks.
        output_df = df.hint("rebalance", partition_by) if partition_by else df
        target = self._publish(
            name, partial(output_df.write.parquet, partitionBy=partition_by)
        )
        return self.spark.read.schema(df.schema).parquet(target).select(*df.columns)

    def csv(self, name: str, df: DataFrame) -> None:
        """Write CSV files with a header, for tools outside Spark."""
        self._publish(name, df.write.options(header=True, escape='"').csv)

    def model(self, name: str, model: MLWritable) -> None:
        """Save a fitted Spark ML model."""
        self._publish(name, model.save)

    def _publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        commit_log = CommitLog(self.spark, f"{self.path}/{name}")
        version = commit_log.new_name()
        target = f"{self.path}/{name}/{version}"
        write_fn(target)
        commit_log.commit({"folder": version})
        logger.info("wrote %s", target)
        return target
