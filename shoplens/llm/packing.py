"""Pack document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver. The resulting packing plan lists the slots
for each length, and each piece looks up its slot by its global rank, so the packing is global even
though each task only sees its own partition.
"""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns, require_positive
from shoplens.llm.configurations import Configuration, plan_packing
from shoplens.llm.corpus import materialize
from shoplens.operators.common.ranking import with_running_total


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each row from ``tokenize_into_pieces``.

    Sequences are numbered from 0, filled from offset 0 without gaps, and hold at most ``capacity``
    tokens. Every row gets its own slot, including duplicates. Existing ``sequence_id`` and
    ``offset`` columns are replaced and all others are preserved. Raises an error if a length is
    null or outside the range 1 to ``capacity``.
    """
    require_columns(pieces, "doc_id", "piece", "length")
    require_positive(capacity=capacity)
    order_cols = ["length", "doc_id", "piece", "serial"]
    keyed_df = materialize(
        pieces.drop("sequence_id", "offset").select(
            *order_cols[:-1],
            F.monotonically_increasing_id().alias("serial"),
            F.struct("*").alias("row"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in keyed_df.groupBy(valid_length).count().collect():
        require(length is not None, f"every piece needs a length from 1 to {capacity}")
        histogram[length] = count
    slots = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_ranges(plan_packing(histogram))
    )

    def lookup_slots(ranks: pa.Array) -> pa.Array:
        slot_ranges = slots.value[
            np.searchsorted(slots.value[:, 0], ranks.to_numpy(), "right") - 1
        ]
        first_rank, length, first_sequence, first_offset, pieces_per_sequence = (
            slot_ranges.T
        )
        sequence_index, slot_index = np.divmod(
            ranks.to_numpy() - first_rank, pieces_per_sequence
        )
        slot_fields = [
            first_sequence + sequence_index,
            first_offset + slot_index * length,
        ]
        return pa.StructArray.from_arrays(slot_fields, ["sequence_id", "offset"])

    slot = F.arrow_udf(lookup_slots, "sequence_id long, offset long")("rank")
    ranks_df = with_running_total(
        keyed_df.drop("row"), order_cols, F.lit(1), "rank"
    ).select("serial", "rank")
    return (
        keyed_df.join(ranks_df, "serial")
        .withColumn("place", slot)
        .select("row.*", "place.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the concatenated ``ids``, ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    require_columns(packed_df, "sequence_id", "offset", "doc_id", "ids")
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_ranges(plan: Counter[Configuration]) -> np.ndarray:
    """Build one slot range per length in each configuration, ordered by piece rank.

    Each row holds the range's first rank (1-based), piece length, first sequence, first offset,
    and number of pieces per sequence.
    """
    slot_ranges, first_sequence = [], 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in groupby(configuration):
            pieces_per_sequence = len(list(group))
            slot_ranges.append(
                (
                    length,
                    first_sequence,
                    offset,
                    pieces_per_sequence,
                    pieces_per_sequence * n_sequences,
                )
            )
            offset += length * pieces_per_sequence
        first_sequence += n_sequences
    table = np.array(sorted(slot_ranges), np.int64).reshape(-1, 5)
    return np.column_stack([np.cumsum(table[:, 4]) - table[:, 4] + 1, table[:, :4]])
