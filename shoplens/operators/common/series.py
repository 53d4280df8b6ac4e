"""Helpers for calendar-based time series.

A series has one row per day, week or month. Its size depends on the date range rather than the
data volume, so ordinary window functions are safe to use on it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import date_range


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in row-level expressions."""
    return df.agg(agg_expr).scalar()


def until(orders: DataFrame, as_of: date | None) -> DataFrame:
    """Filter orders or order lines to those placed on or before ``as_of``, if given."""
    return orders if as_of is None else orders.filter(F.col("order_date") <= as_of)


def reporting_date(df: DataFrame, date_col: str, as_of: date | None = None) -> Column:
    """Return ``as_of``, or else the latest date in the data. Reports never use the system clock."""
    return scalar_aggregate(df, F.max(date_col)) if as_of is None else F.lit(as_of)


def fill_calendar(
    series: DataFrame,
    period_col: str,
    start: Column,
    end: Column,
    step: str = "day",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key and period from ``start`` to ``end``, filling gaps with zeros.

    The series is read twice, so pass a materialized one.
    """
    keys_df = (
        series.select(*keys).distinct()
        if keys
        else series.sparkSession.range(0, 1, 1, 1)
    )
    date_spine = keys_df.withColumns({"_first": start, "_last": end}).select(
        *keys, F.explode(date_range("_first", "_last", step)).alias(period_col)
    )
    return date_spine.join(series, [*keys, period_col], "left").fillna(0)


def with_run_ids(
    series: DataFrame, position: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a ``run`` ID shared by a key's consecutive integer positions (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(position))
    return series.withColumn("run", position - row_number)
