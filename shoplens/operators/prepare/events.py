"""Validate, normalise and deduplicate the tracker's raw event deliveries."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns
from shoplens.functions.numbers import to_cents, null_to_zero
from shoplens.functions.text import normalize_text
from shoplens.operators.common.ranking import min_per_key

REQUIRED_FIELDS = ("event_id", "user_id", "ts", "event_type")
OPTIONAL_FIELDS = (
    "product_id",
    "customer_id",
    "order_id",
    "device_kind",
    "search_term",
    "landing_url",
)
# Clean event columns, in the tie-break order used to deduplicate by event_id.
EVENT_FIELDS = ("ts", "user_id", "event_type", "value_cents", *OPTIONAL_FIELDS)

MAX_DELAY = timedelta(hours=24)


def is_type(*event_types: str) -> Column:
    """Return whether an event is of one of the given types."""
    return F.col("event_type").isin(*event_types)


def is_incomplete() -> Column:
    """Return whether a delivery is missing its event id, user id, timestamp or event type."""
    return reduce(or_, map(F.isnull, REQUIRED_FIELDS))


def is_late(max_delay: timedelta = MAX_DELAY) -> Column:
    """Return whether a delivery was received more than ``max_delay`` after the event time."""
    return F.col("received_at") > F.col("ts") + max_delay


def delivery_quality_checks() -> dict[str, Column]:
    """Return data quality failure conditions for deliveries, keyed by check name.

    A delivery with a null timestamp is flagged as neither ``late`` nor ``clock_ahead``.
    """
    return {
        "incomplete": is_incomplete(),
        "late": is_late(),
        "clock_ahead": F.col("ts") > F.col("received_at"),
    }


def incomplete_deliveries(site_events: DataFrame) -> DataFrame:
    """Return deliveries that lack a required field; ``reason`` names the first one missing."""
    require_columns(site_events, *REQUIRED_FIELDS)
    reason = F.coalesce(
        *[F.when(F.isnull(name), f"no_{name}") for name in REQUIRED_FIELDS]
    )
    return site_events.filter(is_incomplete()).withColumn("reason", reason)


def normalise_events(site_events: DataFrame) -> DataFrame:
    """Derive the clean event columns without filtering or deduplicating."""
    passthrough_cols = [name for name in OPTIONAL_FIELDS if name != "device_kind"]
    require_columns(
        site_events, *REQUIRED_FIELDS, *passthrough_cols, "amount", "device"
    )
    return site_events.withColumns(
        {
            "event_type": normalize_text("event_type"),
            "value_cents": null_to_zero(to_cents("amount")),
            "device_kind": F.col("device.kind"),
        }
    )


def clean_events(
    site_events: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Deduplicate complete deliveries by ``event_id``, keeping the first in ``EVENT_FIELDS`` order.

    Request only the ``fields`` you need. Columns after the last requested one cannot affect the
    result, so they are neither read nor shuffled; most reports thus skip the long landing URLs.
    """
    require(
        bool(fields) and set(fields) <= set(EVENT_FIELDS),
        f"choose fields of {EVENT_FIELDS}",
    )
    sort_cols = EVENT_FIELDS[: max(map(EVENT_FIELDS.index, fields)) + 1]
    require_columns(site_events, *REQUIRED_FIELDS)
    valid_deliveries = normalise_events(site_events.filter(~is_incomplete()))
    events = min_per_key(
        valid_deliveries, ["event_id"], sort_cols, nullable=OPTIONAL_FIELDS
    )
    return events.select("event_id", *fields)
