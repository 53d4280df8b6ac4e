"""Incremental processing helpers: key lookups, cross-batch deduplication and merge functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import sums
from shoplens.sources.checkpoints import write_scratch_table
from shoplens.sources.store import BatchStore, Partitions, Table

# Narrow tables of seen keys gain one small file per batch and are rarely worth compacting.
KEY_COMPACTION_INTERVAL = 1_000
CHANGE_COMPACTION_INTERVAL = 50


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose keys appear in the batch. The first key must be an integer.

    The batch's range for that key is pushed down to Parquet, which skips old files if the key
    increases over time, as IDs and hours do. The stored rows are the probe side of the semi join,
    so they are not shuffled as long as the batch is small enough for Spark to broadcast.
    """
    if not stored_df.inputFiles():
        return stored_df
    min_key, max_key = batch_df.agg(F.min(keys[0]), F.max(keys[0])).first()
    in_range_df = stored_df.filter(F.col(keys[0]).between(min_key, max_key))
    return in_range_df.join(batch_df.select(*keys).distinct(), list(keys), "semi")


def first_seen(
    store: BatchStore,
    seen_table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    partitions: Partitions | None = None,
) -> DataFrame:
    """Append the batch rows whose keys are not yet in ``seen_table``, and return them.

    Keys must be unique within the batch. Previously seen keys are written to a scratch table first,
    so Spark knows how few there are and can run the anti join without shuffling the batch.
    """
    new_df = write_scratch_table(batch_df)
    seen_df = store.changes(seen_table, partitions)
    if seen_df.inputFiles():
        duplicate_keys_df = write_scratch_table(
            filter_by_batch_keys(seen_df, new_df, keys).select(*keys)
        )
        if not duplicate_keys_df.isEmpty():
            new_df = write_scratch_table(
                new_df.join(duplicate_keys_df, list(keys), "anti")
            )
    store.append(seen_table, new_df)
    return new_df


def make_sum_merge(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups deltas by ``keys`` and sums all other columns."""

    def merge(changes_df: DataFrame) -> DataFrame:
        value_columns = [name for name in changes_df.columns if name not in keys]
        return changes_df.groupBy(*keys).agg(*sums(*value_columns))

    return merge
