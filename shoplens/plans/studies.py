"""End-to-end pipelines for the five studies, from raw exports to stored reports.

Each study prepares and materializes its input once, then builds its reports from it. Every output
is fully replaced, so reruns are idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import Period, date_of, month_start
from shoplens.functions.numbers import sums
from shoplens.operators.behaviour import audience, funnels, sessions, visitors
from shoplens.operators.customers.profiles import current_profiles
from shoplens.operators.prepare.events import clean_events, incomplete_deliveries
from shoplens.operators.prepare.orders import rejected_lines, sales_lines
from shoplens.operators.promotions import discounts, lift
from shoplens.operators.retention import cohorts, lifecycle
from shoplens.operators.sales import products, totals
from shoplens.operators.stagnation import bridges, growth
from shoplens.operators.stagnation.queries import BASE_PERIOD, CURRENT_PERIOD
from shoplens.shop import Shop
from shoplens.sources.checkpoints import materialize, write_scratch_table
from shoplens.sources.reports import OutputFolder


def sales_study(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the order exports, publish the sales table and write the monthly reports.

    Each distinct line is written to either ``sales`` or ``quarantined_lines``.
    """
    shop = Shop(spark, folder)
    writer = OutputFolder(spark, output)
    lines_df = shop.table("order_lines")
    orders_df = shop.table("shop_orders")
    sales_df = sales_lines(
        lines_df, orders_df, shop.table("products"), shop.table("shop_customers")
    )

    writer.table("quarantined_lines", rejected_lines(lines_df, orders_df))
    sales_df = writer.table(
        "sales", sales_df.withColumn("month", month_start("order_date")), "month"
    )
    writer.table("sales_rollup", totals.sales_rollup(sales_df))
    writer.table("top_products", products.top_products(sales_df))
    writer.table("abc_classes", products.abc_classes(sales_df))
    return writer.table("monthly_sales", totals.monthly_sales(sales_df))


def behaviour_study(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean the clickstream, write events and sessions, and build a profile for each visitor."""
    shop = Shop(spark, folder)
    writer = OutputFolder(spark, output)
    raw_events_df = shop.table("site_events")
    products_df = shop.table("products")

    writer.table("quarantined_events", incomplete_deliveries(raw_events_df))
    events_df = writer.table(
        "events", clean_events(raw_events_df).withColumn("day", date_of("ts")), "day"
    )
    sessions_df = writer.table("sessions", sessions.sessionize(events_df))
    funnel_progress_df = funnels.funnel_progress(events_df)
    profiles_df = writer.table(
        "visitor_profiles",
        visitors.visitor_profiles(
            events_df, products_df, sessions_df, funnel_progress_df
        ),
    )
    writer.table("funnel", funnels.funnel_report(profiles_df))
    writer.table("session_kpis", sessions.session_kpis(sessions_df))
    writer.table("active_users", audience.active_users(events_df))
    return profiles_df


def retention_study(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the cohort reports, score every customer and export the win-back contact list.

    Orders after ``as_of`` are excluded. Current consent is always used regardless of ``as_of``,
    because the export is used to contact people now.
    """
    shop = Shop(spark, folder)
    writer = OutputFolder(spark, output)
    profiles_df = current_profiles(
        shop.table("shop_customers"), shop.table("customer_updates")
    )
    orders_df = write_scratch_table(
        shop.orders().select("customer_id", "order_date", "net_cents")
    )

    writer.table("cohort_retention", cohorts.cohort_retention(orders_df, as_of))
    writer.table("cohort_ltv", cohorts.cohort_ltv(orders_df, as_of))
    writer.table("customer_flows", cohorts.customer_flows(orders_df, as_of))
    customer_sheet_df = writer.table(
        "customer_sheet", lifecycle.customer_sheet(orders_df, profiles_df, as_of)
    )
    writer.csv(
        "winback_contacts",
        customer_sheet_df.filter(F.col("overdue") & F.col("contactable")),
    )
    return customer_sheet_df


def stagnation_study(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    base_period: Period = BASE_PERIOD,
    current_period: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Identify months with stalled growth, attribute a cause to each and compare two periods."""
    shop = Shop(spark, folder)
    writer = OutputFolder(spark, output)
    daily_sales_df = materialize(
        shop.sales("category")
        .groupBy("category", "order_date")
        .agg(*sums("quantity", "net_cents"))
    )

    diagnosis_df = writer.table(
        "monthly_diagnosis", growth.monthly_diagnosis(shop.orders())
    )
    writer.table("stagnation_periods", growth.stagnation_periods(diagnosis_df))
    writer.table(
        "segment_contribution",
        bridges.segment_contribution(daily_sales_df, base_period, current_period),
    )
    writer.table(
        "price_volume_mix",
        bridges.price_volume_mix(daily_sales_df, base_period, current_period),
    )
    return diagnosis_df


def promotion_study(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the promotion calendar, score every promotion and report on discount depth."""
    shop = Shop(spark, folder)
    writer = OutputFolder(spark, output)
    calendar_df = shop.table("promotions")
    unused_columns = ("line_id", "order_id", "customer_id", "product_id", "ordered_at")
    sales_df = write_scratch_table(shop.sales("category").drop(*unused_columns))

    flagged_df = calendar_df.withColumn("reason", lift.calendar_rejection_reason())
    writer.table("invalid_promotions", flagged_df.filter(F.isnotnull("reason")))
    writer.table("discount_bands", discounts.discount_bands(sales_df))
    writer.table("discount_elasticity", discounts.discount_elasticity(sales_df))
    writer.table("best_discount", discounts.best_discount(sales_df))
    return writer.table(
        "promotion_scorecard", lift.promotion_scorecard(sales_df, calendar_df)
    )
