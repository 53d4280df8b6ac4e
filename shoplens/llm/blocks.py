"""Helpers for running NumPy code on DataFrame partitions through Arrow.

Shuffling a row costs far more than shuffling an array element. Steps that shuffle one entry per
token therefore use ``group_by_destination`` to pack a block's entries into one row of arrays per
destination, and ``reduce_groups`` to stream each destination's rows through a function.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20

Columns = Mapping[str, object]


class RowRun(SimpleNamespace):
    """Consecutive rows with the same ``key`` and ``part``, with each array column concatenated."""


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Return slices of whole texts, each totalling at most ``block_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column name to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(to_record_batches, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply a function to blocks of rows containing about ``block_bytes`` bytes of ``text``."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"], block_bytes):
                yield func(batch[block])

    return map_batches(df, process_blocks, schema)


def to_list_array(values: np.ndarray | pa.Array, sizes: Sequence[int]) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_single_row(**values: object) -> Columns:
    """Build the columns of a single row from scalars and NumPy arrays."""
    return {
        name: (
            to_list_array(value, [len(value)])
            if isinstance(value, np.ndarray)
            else [value]
        )
        for name, value in values.items()
    }


def group_by_destination(
    key: str, destinations: np.ndarray, **columns: np.ndarray
) -> Columns:
    """Group column values into one row of arrays per destination, preserving input order."""
    downcast_ids = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    sizes = np.bincount(destinations)
    used_ids = np.flatnonzero(sizes)
    return {key: used_ids} | {
        name: to_list_array(col[order], sizes[used_ids])
        for name, col in columns.items()
    }


def union_parts(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas, recording each row's input index in ``part``."""
    tagged_dfs = [df.withColumn("part", F.lit(index)) for index, df in enumerate(dfs)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)


def reduce_groups(
    unioned_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[RowRun]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group rows by integer keys and stream each group through a function in ``part`` order.

    Unlike a cogroup, this supports any number of inputs and does not buffer whole groups, so
    memory use depends on what the function retains.
    """

    def iter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[RowRun]:
        for batch in batches:
            array_cols = [
                field.name for field in batch.schema if pa.types.is_list(field.type)
            ]
            run_keys = np.column_stack(
                [batch[name].to_numpy() for name in (*keys, "part")]
            )
            boundaries = np.flatnonzero(np.diff(run_keys, axis=0).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                *key, part = run_keys[start].tolist()
                flattened = {
                    name: batch[name][start:stop].flatten().to_numpy()
                    for name in array_cols
                }
                yield RowRun(key=key, part=part, **flattened)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in groupby(iter_runs(batches), attrgetter("key")):
            yield from func(group)

    partitioned_df = unioned_df.repartition(*keys).sortWithinPartitions(*keys, "part")
    return map_batches(partitioned_df, process_groups, schema)


def sum_by_key(
    chunks: Iterable[Sequence[np.ndarray]], num_columns: int = 1
) -> list[np.ndarray]:
    """Aggregate ``(keys, *values)`` chunks into sorted distinct keys and per-key column sums.

    Chunks are merged incrementally, so memory scales with key cardinality rather than input size.
    """

    def merge(buffer: list[Sequence[np.ndarray]]) -> list[np.ndarray]:
        keys, *values = map(np.concatenate, zip(*buffer))
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return [
            keys[starts],
            *(np.add.reduceat(value[order], starts) for value in values),
        ]

    buffer, unmerged_count = [[np.empty(0, np.int64)] * (1 + num_columns)], 0
    for chunk in chunks:
        buffer.append(chunk)
        unmerged_count += len(chunk[0])
        if unmerged_count > len(buffer[0][0]):
            buffer, unmerged_count = [merge(buffer)], 0
    return merge(buffer) if unmerged_count else buffer[0]
