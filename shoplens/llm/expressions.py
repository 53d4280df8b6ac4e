"""Helpers for building row-level column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark would recompute it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def span(start: Column, stop: Column) -> Column:
    """Return the integers from ``start`` to ``stop`` (exclusive), or an empty array if none."""
    return F.when(stop > start, F.sequence(start, stop - 1)).otherwise(F.array())


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate alternating elements of two arrays into a string, starting with ``segments``."""
    return F.array_join(
        F.zip_with(segments, insertions, lambda x, y: F.concat_ws("", x, y)), ""
    )
