"""Run streaming queries against a batch store, and backfill them from stored logs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.arrivals import BATCHES, arrival_batches
from shoplens.sources.commits import CommitLog
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.store import BatchStore
from shoplens.sources.tables import read_table


def read_deliveries(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read a raw table as a stream of the Parquet files arriving in ``<landing_dir>/<name>``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    return reader.parquet(f"{landing_dir}/{name}")


def trigger(every: str | None) -> dict[str, str | bool]:
    """Return trigger options for an interval such as ``1 minute``, or ``availableNow`` if unset."""
    return {"processingTime": every} if every else {"availableNow": True}


def start_stream(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[BatchStore, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store in ``folder`` exactly once.

    Spark reruns a batch if the query stopped before checkpointing it as complete. The batch id is
    committed atomically with the batch's writes, so such a rerun is detected and skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch_df.sparkSession, folder)
        if batch_id > store.progress.get("batch_id", -1):
            process_batch(store, batch_df)
            store.commit(batch_id=batch_id)

    return (
        stream.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger(every))
        .start()
    )


def replay(
    spark: SparkSession,
    folder: str,
    table_names: Sequence[str],
    arrival_col: str,
    landing_dir: str,
    start_query: Callable[..., StreamingQuery],
    batches: int = BATCHES,
) -> bool:
    """Backfill a streaming job from stored raw tables, in arrival order.

    Rows not yet replayed are copied unchanged to the landing directory in batches. After each
    batch, ``start_query`` is called with one stream per table; the query resumes from its
    checkpoint and then stops. Returns whether this or any earlier run had data to replay.
    """
    commit_log = CommitLog(spark, landing_dir)

    def run_latest_batch() -> None:
        """Publish the latest staged batch, unless an earlier run already did, and run the query."""
        for name in table_names:
            batch_path = f"{name}/{commit_log.state['batch']}"
            if not commit_log.files.exists(batch_path):
                commit_log.files.reveal(f"_drafts/{batch_path}", batch_path)
        start_query(
            *[read_deliveries(spark, landing_dir, name) for name in table_names]
        ).awaitTermination()

    tables = [read_table(spark, folder, name) for name in table_names]
    if commit_log.version:
        run_latest_batch()
    for cutoff, batch_dfs in arrival_batches(
        tables, arrival_col, commit_log.state.get("until"), batches
    ):
        batch_name = commit_log.new_name()
        for name, df in zip(table_names, batch_dfs, strict=True):
            df.write.parquet(f"{landing_dir}/_drafts/{name}/{batch_name}")
        commit_log.commit({"until": cutoff, "batch": batch_name})
        run_latest_batch()
    return commit_log.version > 0
