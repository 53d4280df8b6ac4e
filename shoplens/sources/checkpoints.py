"""Materialize intermediate results to durable storage that survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured for the cluster.

    It is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shoplens-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for tables with no output directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/shoplens-{app_id}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory.

    Use this on an aggregate that several branches of a plan read. Each branch prunes different
    columns, so Spark would otherwise scan and shuffle the large input once per branch. It also
    makes the aggregate a plain join input, which adaptive execution needs to split a skewed key.
    """
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, giving the planner accurate size statistics.

    Unlike ``materialize``, this lets Spark broadcast a small result without first shuffling the
    other side. Iterative jobs need it too: a checkpoint retains its size estimate, which every join
    multiplies, until the planner stalls on the arithmetic after about a dozen iterations. Spark
    does not clean up these tables.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
