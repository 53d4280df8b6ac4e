"""Attribute discounts to promotions, campaign offers or coupons, and flag unexplained ones."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.dates import month_start, time_bucket
from shoplens.functions.numbers import BASIS_POINTS, sums
from shoplens.functions.text import normalize_coupon_code
from shoplens.operators.common.lookups import join_lookup
from shoplens.operators.promotions.campaigns import RESPONSE_WINDOW


def discount_sources(
    sales: DataFrame,
    promotions: DataFrame,
    sends: DataFrame,
    valid_for: timedelta = RESPONSE_WINDOW,
) -> DataFrame:
    """Attribute each discounted line to the first matching ``source``, with that source's id.

    In order of precedence: a ``gift`` (100% discount); an active ``promotion`` in the category
    that covers the discount and requires either no code or the order's code; a ``campaign`` offer
    that covers the discount and was sent within ``valid_for`` before the order; an ``other_coupon``
    that matches no promotion; otherwise ``unexplained``. Promotions and offers are collected into
    arrays before the joins, so overlaps cannot duplicate lines.
    """
    require_columns(
        sales, "line_id", "category", "coupon_code", "customer_id", "ordered_at"
    )
    discount_bp = F.col("discount_bp")
    code = F.col("coupon_code")
    ordered_at = F.col("ordered_at")
    promotions = promotions.withColumn("coupon_code", normalize_coupon_code(code))
    promo_terms = F.struct("promo_id", "start_date", "end_date", discount_bp, code)
    promos_by_category = promotions.groupBy("category").agg(
        F.collect_list(promo_terms).alias("calendar")
    )
    promo_codes = promotions.select(code, F.lit(True).alias("is_promoted")).distinct()

    # An offer's validity period spans two time buckets, so replicate it into both for the join.
    recipient_key = F.struct("customer_id", "slot")
    sent_bucket = time_bucket("sent_at", valid_for)
    offers_by_recipient = (
        sends.filter("treated")
        .withColumn("slot", F.explode(F.array(sent_bucket, sent_bucket + 1)))
        .groupBy(recipient_key.alias("recipient"), "sent_at", "offer_bp")
        .agg(F.max("send_id").alias("send_id"))
        .groupBy("recipient")
        .agg(F.collect_list(F.struct("sent_at", "send_id", "offer_bp")).alias("offers"))
    )

    def matches_promotion(promotion: Column) -> Column:
        is_active = F.col("order_date").between(
            promotion["start_date"], promotion["end_date"]
        )
        meets_code_requirement = promotion["coupon_code"].isNull() | (
            promotion["coupon_code"] == code
        )
        return (
            is_active
            & meets_code_requirement
            & (promotion["discount_bp"] >= discount_bp)
        )

    def matches_offer(offer: Column) -> Column:
        is_active = (offer["sent_at"] < ordered_at) & (
            ordered_at <= offer["sent_at"] + valid_for
        )
        return is_active & (offer["offer_bp"] >= discount_bp)

    source = (
        F.when(discount_bp == BASIS_POINTS, "gift")
        .when(F.isnotnull("promo_id"), "promotion")
        .when(F.isnotnull("send_id"), "campaign")
        .when(code.isNotNull() & F.isnull("is_promoted"), "other_coupon")
        .otherwise("unexplained")
    )
    lines = (
        sales.filter("discount_cents > 0")
        .withColumns(
            {
                "coupon_code": normalize_coupon_code(code),
                "slot": time_bucket(ordered_at, valid_for),
            }
        )
        .withColumn("recipient", recipient_key)
    )
    for lookup in (promos_by_category, promo_codes, offers_by_recipient):
        lines = join_lookup(lines, lookup, lookup.columns[0])
    return lines.withColumns(
        {
            "promo_id": F.array_min(
                F.filter("calendar", matches_promotion)["promo_id"]
            ),
            "send_id": F.array_max(F.filter("offers", matches_offer))["send_id"],
        }
    ).select(
        "line_id",
        "order_date",
        "discount_cents",
        source.alias("source"),
        F.when(discount_bp < BASIS_POINTS, F.coalesce("promo_id", "send_id")).alias(
            "source_id"
        ),
    )


def monthly_discounts(attributed_lines: DataFrame) -> DataFrame:
    """Aggregate ``discount_sources`` output into line counts and discounts per month and source."""
    by_month = attributed_lines.groupBy(
        month_start("order_date").alias("month"), "source"
    )
    return by_month.agg(F.count("*").alias("lines"), *sums("discount_cents"))
