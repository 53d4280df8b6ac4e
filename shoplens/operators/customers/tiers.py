"""Loyalty tier history and revenue by tier at order time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.dates import quarter_start
from shoplens.functions.numbers import safe_divide, sums
from shoplens.operators.common.time_joins import as_of_join
from shoplens.operators.common.windows import SplitWindow
from shoplens.sources.checkpoints import materialize


def tier_observations(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one tier per customer and timestamp before account closure, with ``closed_at``.

    On equal timestamps, updates override the sign-up and the highest ``update_id`` wins.
    """
    require_columns(customers, "customer_id", "signed_up_at", "tier")
    require_columns(updates, "update_id", "customer_id", "changed_at", "closed", "tier")
    closures = materialize(
        updates.filter("closed")
        .groupBy("customer_id")
        .agg(F.min("changed_at").alias("closed_at"))
    )
    sign_ups = customers.select(
        "customer_id", F.col("signed_up_at").alias("changed_at"), "tier"
    )
    return (
        updates.select("customer_id", "changed_at", "tier", "update_id")
        .unionByName(sign_ups, allowMissingColumns=True)
        .filter(F.isnotnull("tier"))
        .groupBy("customer_id", F.col("changed_at").alias("valid_from"))
        .agg(F.max(F.struct("update_id", "tier"))["tier"].alias("tier"))
        .join(closures, "customer_id", "left")
        .filter(F.isnull("closed_at") | (F.col("valid_from") < F.col("closed_at")))
    )


def customer_tier_history(observations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 tier history of each customer, without gaps or overlaps.

    ``valid_to`` is exclusive. The last version ends at account closure, or has a null ``valid_to``.
    """
    require_columns(observations, "customer_id", "valid_from", "tier", "closed_at")
    window = SplitWindow(["customer_id"], ["valid_from"])
    changes = window.lag(observations, {"tier_before": F.col("tier")}).filter(
        ~F.col("tier").eqNullSafe(F.col("tier_before"))
    )
    versions = window.running_total(changes, {"version_no": F.lit(1)})
    return window.lead(versions, {"next_from": F.col("valid_from")}).select(
        "customer_id",
        "version_no",
        "tier",
        "valid_from",
        F.coalesce("next_from", "closed_at").alias("valid_to"),
    )


def revenue_by_tier(orders: DataFrame, observations: DataFrame) -> DataFrame:
    """Aggregate quarterly orders, buyers, revenue and discounts by tier (``none`` if no tier)."""
    order_cols = (
        "customer_id",
        "ordered_at",
        "gross_cents",
        "discount_cents",
        "net_cents",
    )
    require_columns(orders, *order_cols)
    require_columns(observations, "customer_id", "valid_from", "tier", "closed_at")
    orders_with_tier = as_of_join(
        orders.select(*order_cols),
        observations,
        ["customer_id"],
        "ordered_at",
        "valid_from",
    )
    is_account_open = F.isnull("closed_at") | (F.col("ordered_at") < F.col("closed_at"))
    return orders_with_tier.groupBy(
        quarter_start("ordered_at").alias("quarter"),
        F.coalesce(F.when(is_account_open, F.col("tier")), F.lit("none")).alias("tier"),
    ).agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        *sums("net_cents"),
        safe_divide(F.sum("discount_cents"), F.sum("gross_cents")).alias(
            "discount_rate"
        ),
    )
