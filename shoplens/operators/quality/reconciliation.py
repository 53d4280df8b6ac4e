"""Reconciliation of tracked purchase events with booked orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.dates import date_of
from shoplens.operators.common.series import scalar_aggregate
from shoplens.operators.prepare.events import is_type
from shoplens.sources.checkpoints import materialize


def tracking_reconciliation(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile every order that was tracked, or booked within the event log's date range.

    ``verdict`` is ``match``, ``differs``, ``untracked`` or ``unbooked``. Guest orders are unbooked.
    """
    require_columns(events, "ts", "event_type", "order_id", "value_cents")
    require_columns(orders, "order_id", "order_date", "net_cents")
    # Non-purchase events are grouped under a null key, so one pass also gives the log's date range.
    event_totals = materialize(
        events.groupBy(
            F.when(is_type("purchase"), F.col("order_id")).alias("order_id")
        ).agg(
            F.sum("value_cents").alias("tracked_cents"),
            date_of(F.min("ts")).alias("first_day"),
            date_of(F.max("ts")).alias("last_day"),
        )
    )
    tracked_orders = event_totals.filter(F.isnotnull("order_id")).select(
        "order_id", "tracked_cents"
    )
    in_tracking_period = F.col("order_date").between(
        scalar_aggregate(event_totals, F.min("first_day")),
        scalar_aggregate(event_totals, F.max("last_day")),
    )
    match_status = (
        F.when(F.isnull("tracked_cents"), "untracked")
        .when(F.isnull("booked_cents"), "unbooked")
        .when(F.col("booked_cents") == F.col("tracked_cents"), "match")
        .otherwise("differs")
    )
    return (
        orders.select(
            "order_id", "order_date", F.col("net_cents").alias("booked_cents")
        )
        .join(tracked_orders, "order_id", "full")
        .filter(F.isnotnull("tracked_cents") | in_tracking_period)
        .select(
            "order_id", "booked_cents", "tracked_cents", match_status.alias("verdict")
        )
    )
