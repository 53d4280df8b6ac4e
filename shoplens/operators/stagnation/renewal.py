"""Revenue from new customer cohorts and new products, compared with that from older ones."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import days_between, month_index, quarter_start
from shoplens.functions.numbers import safe_divide, sum_if, sums
from shoplens.operators.common.series import reporting_date
from shoplens.operators.retention.histories import customer_months
from shoplens.sources.checkpoints import materialize


def cohort_revenue_layers(orders: DataFrame) -> DataFrame:
    """Compute each complete quarter's revenue by acquisition-year cohort.

    ``revenue_retention`` is a cohort's revenue divided by its revenue in the same quarter a year
    earlier. Growth stalls when the newest cohort only offsets the decline of the older ones.
    """
    acquisition_year = F.year("cohort").cast("long").alias("won_in")
    cohort_revenue = materialize(
        customer_months(orders)
        .groupBy(quarter_start("month").alias("quarter"), acquisition_year)
        .agg(
            F.count_distinct("customer_id").alias("buyers"),
            *sums("net_cents"),
            F.max("latest").alias("latest"),
        )
    )

    def revenue_ratio_over(window: WindowSpec) -> Column:
        return safe_divide("net_cents", F.sum("net_cents").over(window))

    cohort_window = Window.partitionBy("won_in").orderBy(month_index("quarter"))
    is_complete_quarter = F.col("quarter") < quarter_start(
        F.date_add(reporting_date(cohort_revenue, "latest"), 1)
    )
    ratios = {
        "revenue_share": revenue_ratio_over(Window.partitionBy("quarter")),
        "revenue_retention": revenue_ratio_over(cohort_window.rangeBetween(-12, -12)),
    }
    return cohort_revenue.filter(is_complete_quarter).drop("latest").withColumns(ratios)


def range_freshness(sales: DataFrame, new_days: int = 365) -> DataFrame:
    """Compute the revenue share of recently launched products per quarter and category.

    A product counts as new for ``new_days`` after launch, and never if it has no launch date.
    """
    require_columns(
        sales, "product_id", "category", "launched_on", "order_date", "net_cents"
    )
    require_positive(new_days=new_days)
    is_new = days_between("launched_on", "order_date") < new_days
    return (
        sales.groupBy(
            quarter_start("order_date").alias("quarter"), "category", "product_id"
        )
        .agg(
            F.bool_or(is_new).alias("was_new"),
            *sums("net_cents"),
            sum_if(is_new, "net_cents").alias("new_cents"),
        )
        .groupBy("quarter", "category")
        .agg(
            F.count("*").alias("products"),
            F.count_if("was_new").alias("new_products"),
            *sums("net_cents", "new_cents"),
        )
        .withColumn("new_share", safe_divide("new_cents", "net_cents"))
    )
