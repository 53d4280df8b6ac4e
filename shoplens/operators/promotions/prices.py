"""List price history, price change impact and auditing of advertised savings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import date_of, days_between
from shoplens.functions.numbers import to_cents, safe_divide, sum_if
from shoplens.operators.common.lookups import with_attributes
from shoplens.operators.common.series import scalar_aggregate
from shoplens.operators.common.time_joins import sum_over_intervals
from shoplens.operators.common.windows import SplitWindow
from shoplens.operators.promotions.lift import is_promotion_active
from shoplens.sources.checkpoints import materialize, write_scratch_table


def list_prices(price_changes: DataFrame) -> DataFrame:
    """Deduplicate prices (in cents) by product and ``valid_from``, keeping the latest change."""
    require_columns(
        price_changes, "change_id", "product_id", "valid_from", "list_price"
    )
    return (
        price_changes.filter(F.isnotnull("list_price"))
        .groupBy("product_id", "valid_from")
        .agg(
            F.max("change_id").alias("change_id"),
            F.max_by(to_cents("list_price"), "change_id").alias("price_cents"),
        )
    )


def _product_window() -> SplitWindow:
    return SplitWindow(["product_id"], ["valid_from"])


def effective_price_changes(price_changes: DataFrame) -> DataFrame:
    """Return the changes where ``new_cents`` differs from the previous price, ``old_cents``."""
    return (
        _product_window()
        .lag(list_prices(price_changes), {"old_cents": F.col("price_cents")})
        .withColumnRenamed("price_cents", "new_cents")
        .filter(F.col("old_cents") != F.col("new_cents"))
    )


def price_change_impact(
    sales: DataFrame, price_changes: DataFrame, days: int = 28
) -> DataFrame:
    """Compute units sold in the ``days`` before and after each price change, and arc elasticity.

    Changes are excluded unless both windows fit within the date range of the sales.
    """
    require_columns(sales, "product_id", "ordered_at", "quantity")
    require_positive(days=days)
    unit_sales = write_scratch_table(
        sales.select("product_id", "ordered_at", "quantity")
    )
    min_date, max_date = (
        date_of(scalar_aggregate(unit_sales, agg_fn("ordered_at")))
        for agg_fn in (F.min, F.max)
    )
    change_date = date_of("valid_from")
    duration = timedelta(days=days)
    intervals = (
        effective_price_changes(price_changes)
        .filter(
            (days_between(min_date, change_date) > days)
            & (days_between(change_date, max_date) > days)
        )
        .withColumn("after", F.explode(F.array(F.lit(False), F.lit(True))))
    )
    start = F.when(F.col("after"), F.col("valid_from")).otherwise(
        F.col("valid_from") - duration
    )
    interval_units = sum_over_intervals(
        intervals,
        unit_sales,
        ["product_id"],
        start=start,
        end=start + duration,
        time="ordered_at",
        measures={"units": F.col("quantity")},
    )
    unit_change, price_change = (
        safe_divide(F.col(new) - F.col(old), F.col(new) + F.col(old))
        for old, new in (("units_before", "units_after"), ("old_cents", "new_cents"))
    )
    return (
        interval_units.groupBy("change_id", "product_id", "old_cents", "new_cents")
        .agg(
            sum_if(~F.col("after"), "units").alias("units_before"),
            sum_if(F.col("after"), "units").alias("units_after"),
        )
        .withColumn("arc_elasticity", safe_divide(unit_change, price_change))
    )


def true_discount_audit(
    sales: DataFrame,
    promotions: DataFrame,
    price_changes: DataFrame,
    products: DataFrame,
    lookback_days: int = 30,
) -> DataFrame:
    """Compare each promotion's claimed savings with the lowest list price in the lookback window.

    A price increase just before a promotion shows up in ``no_saving_lines``.
    """
    discount_cols = ("discount_bp", "discount_cents", "net_cents")
    require_columns(
        sales, "product_id", "category", "order_date", "quantity", *discount_cols
    )
    require_columns(promotions, "promo_id", "category", "start_date", "end_date")
    require_positive(lookback_days=lookback_days)
    promos = promotions.select("promo_id", "category", "start_date", "end_date")

    price_periods = _product_window().lead(
        list_prices(price_changes), {"valid_to": F.col("valid_from")}
    )
    promo_start = F.col("start_date").cast("timestamp_ntz")
    overlaps_lookback = (F.col("valid_from") < promo_start) & (
        F.isnull("valid_to")
        | (F.col("valid_to") > promo_start - timedelta(days=lookback_days))
    )
    lowest_prices = materialize(
        with_attributes(price_periods, products, "product_id", ["category"])
        .join(promos, "category")
        .filter(overlaps_lookback)
        .groupBy("promo_id", "product_id")
        .agg(F.min("price_cents").alias("low_cents"))
    )

    true_saving = F.col("quantity") * F.col("low_cents") - F.col("net_cents")
    has_prior_price = F.isnotnull("low_cents")
    return (
        sales.filter(F.col("discount_bp") > 0)
        .join(promos, "category")
        .filter(is_promotion_active("order_date"))
        .join(lowest_prices, ["promo_id", "product_id"], "left")
        .groupBy("promo_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(~has_prior_price).alias("unpriced_lines"),
            F.count_if(true_saving <= 0).alias("no_saving_lines"),
            sum_if(has_prior_price, "discount_cents").alias("claimed_cents"),
            sum_if(has_prior_price, true_saving).alias("true_saving_cents"),
        )
    )
