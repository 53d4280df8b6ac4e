"""Coupon redemption and misuse metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.numbers import sums
from shoplens.functions.text import normalize_coupon_code
from shoplens.operators.common.lookups import join_lookup
from shoplens.sources.checkpoints import materialize


def coupon_redemptions(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Aggregate orders, customers, repeat users, amounts and out-of-period orders per coupon code.

    ``outside_orders`` is null for a code that matches no promotion. Promotions that share a code
    are collapsed into one row before the join, so that it cannot duplicate orders.
    """
    require_columns(
        orders,
        "coupon_code",
        "customer_id",
        "order_date",
        "discount_cents",
        "net_cents",
    )
    require_columns(promotions, "coupon_code", "start_date", "end_date")
    validity_period = F.when(
        F.isnotnull("end_date"), F.struct("start_date", "end_date")
    )
    offers_by_code = materialize(
        promotions.groupBy(
            normalize_coupon_code("coupon_code").alias("coupon_code")
        ).agg(F.collect_set(validity_period).alias("offers"))
    )
    is_in_period = F.exists(
        "offers",
        lambda offer: F.col("order_date").between(
            offer["start_date"], offer["end_date"]
        ),
    )
    normalized_orders = orders.withColumn(
        "coupon_code", normalize_coupon_code("coupon_code")
    )
    return (
        join_lookup(
            normalized_orders.filter(F.isnotnull("coupon_code")),
            offers_by_code,
            "coupon_code",
        )
        .withColumn("outside_orders", (~is_in_period).cast("long"))
        .groupBy("coupon_code", "customer_id")
        .agg(
            F.count("*").alias("orders"),
            *sums("discount_cents", "net_cents", "outside_orders"),
        )
        .groupBy("coupon_code")
        .agg(
            *sums("orders"),
            F.count("*").alias("customers"),
            F.count_if(F.col("orders") > 1).alias("repeat_users"),
            *sums("discount_cents", "net_cents", "outside_orders"),
        )
    )
