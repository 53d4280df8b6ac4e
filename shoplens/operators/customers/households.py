"""Identity resolution: group accounts into households by shared device or email address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import month_start
from shoplens.functions.numbers import safe_divide, sums
from shoplens.functions.text import normalize_text, empty_to_null
from shoplens.operators.common.graph import connected_components
from shoplens.operators.common.sets import collect_bounded_sets
from shoplens.sources.checkpoints import materialize


def _shared_email_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the lowest account id with the same email, avoiding all-pairs edges."""
    emails = customers.select(
        "customer_id", empty_to_null(normalize_text("email")).alias("email")
    ).dropna()
    shared_emails = materialize(
        emails.groupBy("email")
        .agg(F.min("customer_id").alias("a"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    return emails.join(shared_emails, "email").select(
        "a", F.col("customer_id").alias("b")
    )


def identity_stitching(
    events: DataFrame, customers: DataFrame, max_device_accounts: int = 20
) -> DataFrame:
    """Return each account's household id (lowest account id), account count and device count.

    Links are transitive. A device with more than ``max_device_accounts`` accounts is treated as
    public (e.g. a showroom tablet): it creates no links and belongs to no household.
    """
    require_columns(events, "user_id", "customer_id")
    require_columns(customers, "customer_id", "email")
    require_positive(max_device_accounts=max_device_accounts)
    sign_ins = materialize(events.select("user_id", "customer_id").dropna().distinct())
    devices = materialize(
        collect_bounded_sets(sign_ins, "user_id", "customer_id", max_device_accounts)
    )
    first_account = F.col("items")[0]
    device_edges = devices.select(
        first_account.alias("a"), F.explode("items").alias("b")
    )
    components = connected_components(
        device_edges.unionByName(_shared_email_edges(customers))
    )

    # All accounts on a device share a household, so count the device once, on its first account.
    accounts = materialize(
        customers.select("customer_id")
        .unionByName(sign_ins.select("customer_id"))
        .withColumn("devices", F.lit(0))
        .unionByName(
            devices.select(
                first_account.alias("customer_id"), F.lit(1).alias("devices")
            )
        )
        .groupBy("customer_id")
        .agg(*sums("devices"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .withColumn("component", F.coalesce("component", "customer_id"))
    )
    households = materialize(
        accounts.groupBy("component").agg(
            F.min("customer_id").alias("household_id"),
            F.count("*").alias("accounts"),
            *sums("devices"),
        )
    )
    members = accounts.select("customer_id", "component")
    return members.join(households, "component").drop("component")


def household_acquisition(orders: DataFrame, households: DataFrame) -> DataFrame:
    """Count new accounts and new households by month of first order.

    ``overstatement`` is the share of new accounts whose household had already ordered.
    """
    require_columns(orders, "customer_id", "order_date")
    require_columns(households, "customer_id", "household_id")
    new_accounts = (
        orders.groupBy("customer_id")
        .agg(month_start(F.min("order_date")).alias("month"))
        .join(households.select("customer_id", "household_id"), "customer_id", "left")
        .groupBy(
            F.coalesce("household_id", "customer_id").alias("household_id"), "month"
        )
        .count()
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("household_id"))
        )
    )
    return (
        new_accounts.groupBy("month")
        .agg(
            F.sum("count").alias("new_accounts"),
            F.count_if(F.col("month") == F.col("first_month")).alias("new_households"),
        )
        .withColumn("overstatement", 1 - safe_divide("new_households", "new_accounts"))
    )
