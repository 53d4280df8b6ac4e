"""Date and timestamp utilities.

Timestamps are ``timestamp_ntz`` values interpreted as UTC. Results do not depend on the session
time zone.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.checks import require
from shoplens.functions.numbers import to_column, integer_divide

MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        require(
            self.first <= self.last,
            f"the period from {self.first} ends before it starts",
        )

    @classmethod
    def year(cls, year: int) -> "Period":
        """Return the period covering a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a year such as ``2024`` or a date range such as ``2024-01-01..2024-03-31``."""
        start, separator, end = text.partition("..")
        if not separator:
            return cls.year(int(text))
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def holds(self, day: Column | str) -> Column:
        """Return whether the date falls within the period."""
        return to_column(day).between(self.first, self.last)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_of(time: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return to_column(time).cast("date")


def hour_of(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(date_of(day), "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_of(day), "month")


def quarter_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its calendar quarter."""
    return F.trunc(date_of(day), "quarter")


def month_index(day: Column | str) -> Column:
    """Return a sequential month number that is continuous across years."""
    return F.year(day) * 12 + F.month(day)


def last_complete_month(day: Column | str) -> Column:
    """Return the first day of the latest month that ends on or before a date."""
    return F.add_months(month_start(F.date_add(day, 1)), -1)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``."""
    return F.datediff(end, start).cast("long")


def date_range(start: Column | str, end: Column | str, step: str = "day") -> Column:
    """Return an array of daily, weekly or monthly dates, or null if ``end`` precedes ``start``."""
    start, end = to_column(start), to_column(end)
    if step == "month":
        offsets = F.sequence(F.lit(0), month_index(end) - month_index(start))
        return F.when(
            start <= end, F.transform(offsets, lambda n: F.add_months(start, n))
        )
    offsets = F.sequence(
        F.lit(0), F.datediff(end, start), F.lit({"day": 1, "week": 7}[step])
    )
    return F.when(start <= end, F.transform(offsets, lambda n: F.date_add(start, n)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a microsecond-precision decimal."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def to_epoch_micros(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since ``datetime.min``, for window range frames."""
    return (
        seconds_between(timestamp_ntz_literal(datetime.min), time) * MICROS_PER_SECOND
    ).cast("long")


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket. ``width`` must be whole seconds."""
    seconds, remainder = divmod(width, timedelta(seconds=1))
    require(
        seconds > 0 and not remainder,
        f"a slot must be a positive number of seconds, got {width}",
    )
    return integer_divide(
        (to_column(time) - timestamp_ntz_literal(datetime.min)).cast("long"), seconds
    )


def to_zoned_timestamp(time: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a time-zone-aware timestamp, as watermarks require."""
    return F.timestamp_seconds(
        seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), time)
    )


def to_timestamp_ntz(time: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    seconds = (F.unix_micros(time).cast("decimal(20,0)") / MICROS_PER_SECOND).cast(
        "decimal(18,6)"
    )
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + F.make_dt_interval(
        secs=seconds
    )
