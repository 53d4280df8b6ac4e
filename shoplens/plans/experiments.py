"""Audience selection and treatment/holdout assignment for the next retention campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns
from shoplens.functions.dates import date_of
from shoplens.operators.common.lookups import join_lookup
from shoplens.operators.common.ranking import with_running_total
from shoplens.operators.common.series import reporting_date
from shoplens.operators.customers.households import identity_stitching
from shoplens.operators.customers.profiles import current_profiles
from shoplens.operators.retention.lifecycle import customer_sheet
from shoplens.shop import Shop
from shoplens.sources.checkpoints import write_scratch_table
from shoplens.sources.reports import OutputFolder

CONTACT_COOLDOWN_DAYS = 30


def screen_candidates(
    customer_sheet_df: DataFrame, households_df: DataFrame, contacted_df: DataFrame
) -> DataFrame:
    """Return contactable, inactive customers with an exclusion ``reason`` (null if eligible).

    At most one account per household is eligible, so an offer cannot leak into the holdout group
    through a shared household.
    """
    require_columns(
        customer_sheet_df,
        "customer_id",
        "contactable",
        "status",
        "rfm_segment",
        "net_cents",
    )
    is_active = F.col("status") == "active"
    accounts_df = write_scratch_table(
        customer_sheet_df.withColumn("candidate", F.col("contactable") & ~is_active)
        .unionByName(
            contacted_df.withColumn("contacted", F.lit(True)), allowMissingColumns=True
        )
        .join(
            households_df.select("customer_id", "household_id"), "customer_id", "left"
        )
        .withColumn("household_id", F.coalesce("household_id", "customer_id"))
    )
    sort_key = F.when(F.col("candidate"), F.struct(-F.col("net_cents"), "customer_id"))
    household_status_df = accounts_df.groupBy("household_id").agg(
        F.bool_or(is_active).alias("is_active"),
        F.bool_or("contacted").alias("was_contacted"),
        F.min(sort_key)["customer_id"].alias("speaker"),
    )
    exclusion_reason = (
        F.when(F.col("is_active"), "household_active")
        .when(F.col("was_contacted"), "household_contacted")
        .when(F.col("customer_id") != F.col("speaker"), "other_account_chosen")
    )
    return join_lookup(
        accounts_df.filter("candidate"), household_status_df, "household_id"
    ).select(
        "household_id",
        "customer_id",
        "rfm_segment",
        "net_cents",
        exclusion_reason.alias("reason"),
    )


def assign_groups(
    audience_df: DataFrame, seed: int, holdout_percent: int = 30
) -> DataFrame:
    """Add a ``treated`` flag using seeded random assignment, stratified by RFM segment.

    The flag is false for ``holdout_percent`` percent of each segment, rounded down.
    """
    require(0 <= holdout_percent <= 100, "the holdout must lie within 0-100%")
    hashed_df = audience_df.withColumn("lot", F.xxhash64(F.lit(seed), "household_id"))
    ranked_df = with_running_total(
        hashed_df, ["lot", "household_id"], F.lit(1), "place", ["rfm_segment"]
    )
    is_treated = F.col("place") * holdout_percent % 100 >= holdout_percent
    return ranked_df.select(*audience_df.columns, is_treated.alias("treated"))


def campaign_audience(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    campaign: str = "winback",
    seed: int = 0,
) -> DataFrame:
    """Select one opted-in customer per lapsed household and assign each to treatment or holdout."""
    shop = Shop(spark, folder)
    writer = OutputFolder(spark, output)
    customers_df = shop.table("shop_customers")
    orders_df = write_scratch_table(
        shop.orders().select("customer_id", "order_date", "net_cents")
    )
    customer_sheet_df = customer_sheet(
        orders_df, current_profiles(customers_df, shop.table("customer_updates"))
    )
    in_cooldown = date_of("sent_at") >= F.date_sub(
        reporting_date(orders_df, "order_date"), CONTACT_COOLDOWN_DAYS
    )
    contacted_df = (
        shop.table("campaign_sends")
        .filter(F.col("treated") & in_cooldown)
        .select("customer_id")
    )
    households_df = identity_stitching(shop.events("customer_id"), customers_df)

    screened_df = write_scratch_table(
        screen_candidates(customer_sheet_df, households_df, contacted_df.distinct())
    )
    writer.table(f"{campaign}/left_out", screened_df.dropna(subset="reason"))
    audience_df = screened_df.filter(F.isnull("reason")).drop("reason")
    assignments_df = writer.table(
        f"{campaign}/assignment", assign_groups(audience_df, seed)
    )
    writer.csv(
        f"{campaign}/contacts",
        assignments_df.filter("treated").withColumn("campaign", F.lit(campaign)),
    )
    return assignments_df
