"""Data quality reports built from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.quality import audit, reconciliation
from shoplens.shop import Shop
from shoplens.sources.reports import OutputFolder
from shoplens.sources.tables import read_table

AUDITED_TABLES = (
    "order_lines",
    "shop_orders",
    "products",
    "shop_customers",
    "site_events",
)


def input_quality_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the raw table schemas, then write and return the failure count for each check."""
    tables = [
        read_table(spark, folder, name, exact_types=True) for name in AUDITED_TABLES
    ]
    report = audit.input_quality_audit(*tables)
    return OutputFolder(spark, output).table("input_quality_audit", report)


def tracking_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile tracked purchase events with booked orders by order ID."""
    shop = Shop(spark, folder)
    events = shop.events("value_cents", "order_id")
    return reconciliation.tracking_reconciliation(events, shop.orders())
