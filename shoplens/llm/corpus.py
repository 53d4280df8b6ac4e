"""Helpers for reading corpus tables, keying documents and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.session import add_library_to_worker_path
from shoplens.sources.checkpoints import write_scratch_table

# Neither setting affects results. The first deletes a step's shuffle files once it is written;
# the second caps Arrow batch size so long texts or arrays do not accumulate in a Python worker.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<folder>/<name>.parquet``, which may be a file or a directory."""
    add_library_to_worker_path(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    require_columns(docs, "doc_id", "text")
    return docs.select(F.col("doc_id").cast("long"), "text")


def document_key() -> Column:
    """Return a non-null document join key that works even with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


def fold(num_folds: int) -> Column:
    """Return a document's zero-based fold index, determined solely by a hash of its ID."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and store it as Parquet in the shared scratch directory."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _STEP_SPARK_CONF}
    try:
        for name, value in _STEP_SPARK_CONF.items():
            conf.set(name, value)
        return write_scratch_table(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)
