"""Per-key minimums, top-k, global running totals and percentiles without a single-task sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_positive
from shoplens.operators.common.windows import SplitWindow


def min_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Return each key with the lexicographic minimum of its ``order_by`` columns.

    Nulls sort last in the ``nullable`` columns. This is an aggregation, so rows with the same key
    are combined map-side before the shuffle.
    """
    sort_fields = []
    for name in order_by:
        if name in nullable:
            sort_fields.append(F.isnull(name).alias(f"_no_{name}"))
        sort_fields.append(F.col(name))
    min_df = df.groupBy(*keys).agg(F.min(F.struct(*sort_fields)).alias("_least"))
    return min_df.select(*keys, *[f"_least.{name}" for name in order_by])


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_no``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies
    the limit in every map task, so a large group is never shuffled in full.
    """
    require_positive(k=k)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("rank_no", rank)
        .filter(F.col("rank_no") <= k)
        .withColumn("rank_no", F.col("rank_no").cast("long"))
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``value``, per key or globally. ``order_by`` must have no ties."""
    return SplitWindow(keys, order_by).running_total(df, {output_col: value})


def with_rank(
    df: DataFrame, measure: str, tiebreaker: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, each row's 1-based rank by ``measure`` in descending order."""
    negated_df = df.withColumn("_falling", -F.col(measure))
    return with_running_total(
        negated_df, ["_falling", tiebreaker], F.lit(1), "place", keys
    ).drop("_falling")


def discrete_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent``% of rows at or below it.

    The input must be a cumulative histogram with the columns ``at_or_below`` and ``total``.
    """
    return F.min(
        F.when(F.col("at_or_below") * 100 >= F.col("total") * percent, F.col(value_col))
    )


def day_histogram(df: DataFrame, keys: Sequence[str], days_col: str) -> DataFrame:
    """Build a cumulative histogram of ``days_col`` for each key.

    Each bin has its row count ``n``, the cumulative count ``at_or_below`` and the key's ``total``.
    A key has at most one bin per day covered by the data, so the window partitions are small.
    """
    key_window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, days_col)
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "at_or_below": F.sum("n").over(key_window.orderBy(days_col)),
                "total": F.sum("n").over(key_window),
            }
        )
    )
