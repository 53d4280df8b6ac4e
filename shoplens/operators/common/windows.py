"""Skew-resistant window functions for keys with too many rows for one task.

``Window.partitionBy(user)`` sends all of a bot's events to one task, and adaptive query execution
(AQE) cannot split a window partition. ``SplitWindow`` splits each key's rows into blocks, processes
the blocks in parallel, and uses only their boundary rows to carry results between blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplens.functions.numbers import null_to_zero

Values = Mapping[str, Column]


def with_range_blocks(
    df: DataFrame, order_by: Sequence[str], block_col: str = "block"
) -> DataFrame:
    """Range-partition rows into similarly sized blocks and add the block id; ties share a block.

    Range boundaries are sampled, so they may differ between evaluations of the result.
    """
    return df.repartitionByRange(*order_by).withColumn(
        block_col, F.spark_partition_id()
    )


@dataclass(frozen=True)
class SplitWindow:
    """An ordered window that splits each key's rows into blocks.

    ``order`` must break all ties between distinct rows of a key, so that a retried task picks the
    same boundary rows. Blocks have similar row counts, so bursts are split evenly and low-volume
    keys stay in one block. Passing a ``block`` column, which must be non-null and non-decreasing
    in ``order``, avoids the range shuffle that assigns blocks.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column | None = None
    backwards: bool = False

    def reversed(self) -> "SplitWindow":
        """Return a copy of this window with the sort order reversed."""
        return replace(self, backwards=not self.backwards)

    def lag(self, df: DataFrame, values: Values) -> DataFrame:
        """Add each value from the key's previous row; null on the first row."""
        block_window = self._inside()
        boundary_window = self._across(F.col("_opens") | F.col("_closes"))
        values_struct = F.struct(*[value.alias(name) for name, value in values.items()])
        flagged = self._in_blocks(df.withColumn("_values", values_struct)).withColumns(
            {
                "_before": F.lag("_values").over(block_window),
                "_opens": F.lag("_block").over(block_window).isNull(),
                "_closes": F.lead("_block").over(block_window).isNull(),
            }
        )
        previous = F.coalesce("_before", F.lag("_values").over(boundary_window))
        return flagged.withColumn("_before", previous).select(*df.columns, "_before.*")

    def lead(self, df: DataFrame, values: Values) -> DataFrame:
        """Add each value from the key's next row; null on the last row."""
        return self.reversed().lag(df, values)

    def last_seen(
        self, df: DataFrame, values: Values, only: Column | None = None
    ) -> DataFrame:
        """Forward-fill each value with its last non-null, up to and including the current row.

        ``only`` filters the output. Other rows still contribute, but are dropped early in the plan.
        """
        return self.scan(df, {}, values, only)

    def running_total(
        self, df: DataFrame, values: Values, only: Column | None = None
    ) -> DataFrame:
        """Add the inclusive cumulative sum of each value; ``only`` works as in ``last_seen``."""
        return self.scan(df, values, {}, only)

    def scan(
        self, df: DataFrame, totals: Values, latest: Values, only: Column | None = None
    ) -> DataFrame:
        """Compute ``running_total`` for ``totals`` and ``last_seen`` for ``latest`` in one pass.

        Aggregates within each block, then across the per-block results, and combines the two.
        """

        def aggregate(name: str, value: Column) -> Column:
            return F.sum(value) if name in totals else F.last(value, True)

        def combine(name: str, local: Column, carry: Column) -> Column:
            return (
                null_to_zero(local) + null_to_zero(carry)
                if name in totals
                else F.coalesce(local, carry)
            )

        values = {**totals, **latest}
        block_window = self._inside()
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_blocks = self._across(F.col("_closes")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        whole_block = Window.partitionBy(*self.keys, "_block")

        local_cols = {
            f"_own_{name}": aggregate(name, value).over(running_window)
            for name, value in values.items()
        }
        carry_cols = {
            f"_carried_{name}": F.when(
                F.col("_closes"),
                aggregate(name, F.col(f"_own_{name}")).over(preceding_blocks),
            )
            for name in values
        }
        result_cols = {
            name: combine(
                name,
                F.col(f"_own_{name}"),
                F.first(f"_carried_{name}", True).over(whole_block),
            )
            for name in values
        }
        return (
            self._in_blocks(
                df.withColumn("_kept", F.lit(True) if only is None else only)
            )
            .withColumns(
                {**local_cols, "_closes": F.lead("_block").over(block_window).isNull()}
            )
            .filter(F.col("_kept") | F.col("_closes"))
            .withColumns(carry_cols)
            .withColumns(result_cols)
            .filter("_kept")
            .drop("_block", "_kept", "_closes", *local_cols, *carry_cols)
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        """Assign block ids and repartition by key and block.

        The shuffle is explicit because a window would accept input partitioned by key alone.
        """
        if self.block is None:
            df = with_range_blocks(df, [*self.keys, *self.order], "_block")
        else:
            df = df.withColumn("_block", self.block)
        return df.repartition(*self.keys, "_block")

    def _sorted(self, window: WindowSpec) -> WindowSpec:
        return window.orderBy(*map(F.desc if self.backwards else F.asc, self.order))

    def _inside(self) -> WindowSpec:
        return self._sorted(Window.partitionBy(*self.keys, "_block"))

    def _across(self, is_boundary: Column) -> WindowSpec:
        """Return a window with a key's boundary rows in one partition and the rest by block."""
        return self._sorted(
            Window.partitionBy(*self.keys, F.when(~is_boundary, F.col("_block")))
        )
