"""SparkSession setup with a default configuration tuned for these jobs."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short stages that share generated code, and build wide expressions in Python.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shoplens",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. The configuration affects performance, not results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's copy of the library to the Python workers' ``PYTHONPATH``.

    This supports running from an uninstalled checkout. Remote executors still need the library
    installed or shipped to them.
    """
    library_root = str(Path(__file__).resolve().parents[1])
    worker_env = spark.sparkContext.environment
    worker_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    # Changing the environment makes Spark start a second worker pool, so only do it when needed.
    if library_root not in [
        *worker_paths,
        *os.environ.get("PYTHONPATH", "").split(os.pathsep),
    ]:
        worker_env["PYTHONPATH"] = os.pathsep.join([*worker_paths, library_root])
