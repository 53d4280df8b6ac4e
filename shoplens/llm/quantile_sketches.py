"""Quantile sketches stored as DataFrames of counts in logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, VLDB 2019). Sketches merge by summing bucket counts, so
merging across shards or days gives exactly the sketch of the combined rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quantile error is at most 0.5% of (true value + _UNIT). Values up to a billion need 3,000 buckets.
_WIDTH, _UNIT = 0.01, 1e-4


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the count ``n`` per key and ``bucket`` for a column of non-negative values."""
    bucket = F.rint(F.log1p(F.col(value_col) / _UNIT) / _WIDTH).cast("int")
    return df.groupBy(*keys, bucket.alias("bucket")).agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same keys by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the count ``n`` and the estimated quantiles for each key.

    ``quantiles`` maps output column names to probabilities. Each estimate is the smallest bucket
    value whose cumulative fraction is at least that probability.
    """
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("n").over(key_window.orderBy("bucket")) / F.sum("n").over(key_window)
    bucket_value = F.expm1(F.col("bucket") * _WIDTH) * _UNIT
    estimates = [
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        merge(sketches, keys)
        .withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *estimates)
    )
