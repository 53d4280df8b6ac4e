"""Strict string parsers that return null for malformed input instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression to block predicate pushdown. Select the result as a top-level column.

    Otherwise Spark inlines an expensive parser into a filter once per field that the filter reads.
    """
    return F.explode(F.array(value))


def parse_utc_timestamp(text: Column, allow_offset: bool = False) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ`` to UTC, optionally accepting an offset such as ``+03:00``."""
    zone_pattern = f"(?:Z|{_UTC_OFFSET_PATTERN})" if allow_offset else "Z"
    local_ts = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    offset = F.substring(text, 20, 6).try_cast("interval hour to minute")
    utc_ts = F.when(text.endswith("Z"), local_ts).otherwise(local_ts - offset)
    return F.when(text.rlike(rf"^{_LOCAL_TIME_PATTERN}{zone_pattern}\z"), utc_ts)


def price_in_cents(text: Column) -> Column:
    """Parse a price with up to ten integer digits and two decimal places into cents."""
    price = F.when(text.rlike(r"^\d{1,10}(?:\.\d{1,2})?\z"), text).cast("decimal(12,2)")
    return (price * 100).cast("long")
