"""Split a backlog of rows into batches by arrival time."""

import math
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_positive
from shoplens.functions.dates import timestamp_ntz_literal

BATCHES = 3
ROWS_PER_BATCH = 1_000_000_000


def arrival_batches(
    source_dfs: Sequence[DataFrame],
    arrival_column: str,
    watermark: str | None,
    num_batches: int = BATCHES,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> Iterator[tuple[str, list[DataFrame]]]:
    """Split rows that arrived after ``watermark`` into consecutive batches of roughly equal size.

    Produces ``num_batches`` batches, or more if they would exceed ``rows_per_batch``. There are
    fewer only if there are too few distinct timestamps, as rows with the same arrival time always
    share a batch.

    Yields each batch's end time in ISO format and one filtered DataFrame per source. Persist the
    end time and pass it as ``watermark`` on the next run. The sources must be complete up to their
    latest arrival time.
    """
    require_positive(batches=num_batches, rows_per_batch=rows_per_batch)
    arrived_at = F.col(arrival_column)
    is_pending = (
        F.lit(True)
        if watermark is None
        else arrived_at > timestamp_ntz_literal(datetime.fromisoformat(watermark))
    )
    arrivals_df = reduce(
        DataFrame.unionByName,
        [df.filter(is_pending).select(arrival_column) for df in source_dfs],
    )
    row_count, latest_arrival = arrivals_df.agg(
        F.count(arrival_column), F.max(arrival_column)
    ).first()
    if not row_count:
        return
    num_batches = max(num_batches, math.ceil(row_count / rows_per_batch))
    batch_ends = {*_cut_points(arrivals_df, num_batches), latest_arrival}
    if len(batch_ends) < num_batches:
        # A bulk load put several cut points on one timestamp; take the rest from distinct times.
        batch_ends.update(
            sorted(_cut_points(arrivals_df.distinct(), num_batches) - batch_ends)[
                : num_batches - len(batch_ends)
            ]
        )
    for batch_end in sorted(batch_ends):
        yield batch_end.isoformat(), [
            df.filter(is_pending & (arrived_at <= timestamp_ntz_literal(batch_end)))
            for df in source_dfs
        ]
        is_pending = arrived_at > timestamp_ntz_literal(batch_end)


def _cut_points(arrivals_df: DataFrame, num_batches: int) -> set[datetime]:
    if num_batches == 1:
        return set()
    # Subtract an epsilon so floating-point rounding cannot shift a cut point to the next row.
    quantiles = [n / num_batches - 1e-12 for n in range(1, num_batches)]
    return set(
        arrivals_df.agg(
            F.percentile_approx(arrivals_df.columns[0], quantiles, 300 * num_batches)
        ).first()[0]
    )
