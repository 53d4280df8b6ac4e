"""Repeat purchase rates, purchase intervals and replenishment timing."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import days_between, month_start
from shoplens.functions.numbers import safe_divide
from shoplens.operators.common.ranking import day_histogram, discrete_percentile
from shoplens.operators.common.series import reporting_date
from shoplens.operators.retention.histories import first_repeat_purchases
from shoplens.sources.checkpoints import materialize


def repeat_purchase_rate(
    orders: DataFrame, within_days: int = 180, as_of: date | None = None
) -> DataFrame:
    """Compute the share of each cohort that buys again within ``within_days`` of the first order.

    Only customers observed for at least that long are eligible, to avoid understating the rate for
    recent cohorts.
    """
    require_positive(within_days=within_days)
    return (
        first_repeat_purchases(orders, as_of)
        .filter(F.col("observed_days") >= within_days)
        .groupBy(month_start("first_date").alias("cohort"))
        .agg(
            F.count("*").alias("eligible"),
            F.count_if(F.col("days_to_repeat") <= within_days).alias("repeaters"),
        )
        .withColumn("repeat_rate", safe_divide("repeaters", "eligible"))
    )


def repurchase_survival(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for days from first to second purchase.

    Customers with no repeat purchase are right-censored at the reporting date.
    """
    durations = (
        first_repeat_purchases(orders, as_of)
        .withColumn("duration_days", F.coalesce("days_to_repeat", "observed_days"))
        .groupBy("duration_days")
        .agg(
            F.count("*").alias("customers"),
            F.count("days_to_repeat").alias("repurchased"),
        )
    )
    at_risk = F.sum("customers").over(Window.orderBy(F.desc("duration_days")))
    survival = F.product(1 - safe_divide("repurchased", "at_risk")).over(
        Window.orderBy("duration_days")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "duration_days",
        "at_risk",
        "repurchased",
        (F.col("customers") - F.col("repurchased")).alias("censored"),
        F.round(survival, 6).alias("survival"),
    )


def purchase_intervals(orders: DataFrame, group_col: str = "segment") -> DataFrame:
    """Compute the mean and exact percentiles of gaps between customers' purchase days, by group."""
    require_columns(orders, group_col, "customer_id", "order_date")
    purchase_window = Window.partitionBy(group_col, "customer_id").orderBy("order_date")
    gaps = (
        orders.select(group_col, "customer_id", "order_date")
        .distinct()
        .withColumn(
            "days",
            days_between(F.lag("order_date").over(purchase_window), "order_date"),
        )
        .filter(F.isnotnull("days"))
    )
    return (
        day_histogram(gaps, [group_col], "days")
        .groupBy(group_col)
        .agg(
            F.sum("n").alias("intervals"),
            safe_divide(F.sum(F.col("days") * F.col("n")), F.sum("n")).alias(
                "mean_days"
            ),
            discrete_percentile("days", 50).alias("p50_days"),
            discrete_percentile("days", 90).alias("p90_days"),
        )
    )


def replenishment_due(
    sales: DataFrame, min_gaps: int = 5, within_days: int = 30
) -> DataFrame:
    """Find customers due to repurchase a product within ``within_days`` of the latest order date.

    A product's replenishment cycle is the median gap between its repeat buyers' last two purchases,
    so each buyer is weighted equally. Returned lines do not count as purchases.
    """
    require_columns(sales, "customer_id", "product_id", "order_date", "returned")
    require_positive(min_gaps=min_gaps)
    key_cols = ["customer_id", "product_id"]
    prior_purchase_date = F.when(
        F.col("kept_on") < F.col("last_bought"), F.col("kept_on")
    )
    last_purchases = materialize(
        sales.select(*key_cols, "order_date", "returned")
        .distinct()
        .withColumn("kept_on", F.when(~F.col("returned"), F.col("order_date")))
        .withColumn("last_bought", F.max("kept_on").over(Window.partitionBy(*key_cols)))
        .groupBy(*key_cols, "last_bought")
        .agg(
            F.max(prior_purchase_date).alias("bought_before"),
            F.max("order_date").alias("latest"),
        )
    )
    gaps = last_purchases.filter(F.isnotnull("bought_before")).withColumn(
        "days", days_between("bought_before", "last_bought")
    )
    cycles = materialize(
        day_histogram(gaps, ["product_id"], "days")
        .filter(F.col("total") >= min_gaps)
        .groupBy("product_id")
        .agg(discrete_percentile("days", 50).alias("cycle_days"))
    )
    return (
        last_purchases.join(cycles, "product_id")
        .withColumn(
            "due_date", F.date_add("last_bought", F.col("cycle_days").cast("int"))
        )
        .filter(
            F.abs(days_between("due_date", reporting_date(last_purchases, "latest")))
            <= within_days
        )
        .select(*key_cols, "last_bought", "cycle_days", "due_date")
    )
