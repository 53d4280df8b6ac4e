"""Many-to-one lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.text import UNKNOWN


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key. Spark decides by size whether to broadcast.

    In a shuffle join, Spark splits a skewed partition only if no downstream operator relies on the
    partitioning by join key. The null-safe comparison guarantees this, because it partitions by
    expressions derived from the key rather than by the key itself.
    """
    lookup_df = lookup_df.filter(F.isnotnull(key)).withColumnRenamed(key, "_key")
    return df.join(lookup_df, F.col(key).eqNullSafe(F.col("_key")), how).drop("_key")


def with_attributes(
    df: DataFrame, dimension: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Add dimension attributes by key. Null strings become ``unknown``; other types stay null."""
    require_columns(dimension, key, *attributes)
    return join_lookup(df, dimension.select(key, *attributes), key).fillna(
        UNKNOWN, list(attributes)
    )
