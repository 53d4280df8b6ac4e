"""Exactly-once ingestion of CSV and JSON deliveries into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.checks import require_positive
from shoplens.sources import event_exports, order_feed
from shoplens.sources.changes import first_seen
from shoplens.sources.checkpoints import materialize
from shoplens.sources.store import BatchStore, Table
from shoplens.sources.tables import read_table

FILES_PER_BATCH = 1_000

EXPORTED_EVENTS = Table(
    "exported_events",
    "export_line_id bigint, ts timestamp_ntz, event_type string, sku string, brand string, "
    "price_cents bigint, visitor string",
    partition=("day", "cast(ts as date)"),
)
QUARANTINED_LINES = Table(
    "quarantined_lines",
    "export_line_id bigint, file_name string, raw_line string, verdict string",
)
LOADED_FILES = Table("loaded_files", "file_name string")

DOCUMENTS = Table(
    "documents",
    order_feed.DOCUMENT_SCHEMA,
    partition=("month", "trunc(cast(received_at as date), 'month')"),
)
SEEN_MESSAGES = Table("seen_messages", "message_id bigint")
QUARANTINED_MESSAGES = Table(
    "quarantined_messages",
    "message_id bigint, received_at timestamp_ntz, payload string, verdict string",
)


def _route_by_verdict(
    store: BatchStore, parsed_df: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Append each row to the valid or quarantine table, materializing first to parse only once."""
    parsed_df = materialize(parsed_df)
    store.append(valid_table, parsed_df.filter(F.col("verdict") == "ok"))
    store.append(quarantine_table, parsed_df.filter(F.col("verdict") != "ok"))


def _read_verdicts(
    store: BatchStore, valid_table: Table, quarantine_table: Table
) -> DataFrame:
    valid_df = store.read(valid_table).withColumn("verdict", F.lit("ok"))
    return valid_df.unionByName(store.read(quarantine_table), allowMissingColumns=True)


def _keep_raw_if_invalid(parsed_df: DataFrame, raw_column: str) -> DataFrame:
    return parsed_df.withColumn(
        raw_column, F.when(F.col("verdict") != "ok", F.col(raw_column))
    )


def load_event_exports(
    store: BatchStore, lines_df: DataFrame, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Load the lines of all files that the store has not yet recorded as loaded.

    Files are committed in batches, so an interruption loses at most the current batch. Lines are
    parsed in their input partitions, so one large file parallelizes as well as many small ones.
    """
    require_positive(files_per_batch=files_per_batch)
    file_names_df = materialize(lines_df.select("file_name").distinct())
    while True:
        pending_df = file_names_df.join(store.read(LOADED_FILES), "file_name", "anti")
        batch_files = [
            row.file_name
            for row in pending_df.orderBy("file_name").take(files_per_batch)
        ]
        if not batch_files:
            return
        in_batch = F.col("file_name").isin(batch_files)
        parsed_df = event_exports.parse_export_lines(lines_df.filter(in_batch))
        _route_by_verdict(
            store,
            _keep_raw_if_invalid(parsed_df, "raw_line"),
            EXPORTED_EVENTS,
            QUARANTINED_LINES,
        )
        store.append(LOADED_FILES, file_names_df.filter(in_batch))
        store.commit()


def load_order_feed(store: BatchStore, messages_df: DataFrame) -> None:
    """Load the messages whose IDs are not yet in the store."""
    parsed_df = order_feed.parse_messages(
        first_seen(store, SEEN_MESSAGES, messages_df, ["message_id"])
    )
    _route_by_verdict(
        store,
        _keep_raw_if_invalid(parsed_df, "payload"),
        DOCUMENTS,
        QUARANTINED_MESSAGES,
    )
    store.commit()


def event_export_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the legacy tracker's CSV lines and return every stored line with its verdict."""
    store = BatchStore(spark, output)
    load_event_exports(store, read_table(spark, folder, "event_exports"))
    stored_df = _read_verdicts(store, EXPORTED_EVENTS, QUARANTINED_LINES)
    return stored_df.select("export_line_id", "verdict", *event_exports.EVENT_COLUMNS)


def order_feed_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the marketplace JSON documents and return every stored message with its verdict."""
    store = BatchStore(spark, output)
    load_order_feed(store, read_table(spark, folder, "order_feed"))
    stored_df = _read_verdicts(store, DOCUMENTS, QUARANTINED_MESSAGES)
    return stored_df.select(
        "message_id", "verdict", *order_feed.HEADER_FIELDS, "units", "net_cents"
    )
