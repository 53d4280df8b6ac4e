"""Data quality audit of the raw order and site event tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import null_to_zero, safe_divide
from shoplens.operators.prepare.events import delivery_quality_checks
from shoplens.operators.prepare.orders import line_quality_checks


def _count_orphan_rows(df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    """Count the rows whose foreign key is null or has no match in ``parent_df``.

    Rows are pre-aggregated by key, so a hot key contributes only one row to the join.
    """
    orphan_counts = (
        df.groupBy(key).count().join(parent_df.select(key).distinct(), key, "anti")
    )
    return orphan_counts.agg(null_to_zero(F.sum("count")).alias("failed"))


def _audit_table(
    table_name: str,
    df: DataFrame,
    key: str,
    row_checks: Mapping[str, Column],
    orphan_counts: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one row per check, covering duplicate keys, row-level failures and orphan rows."""
    counts = df.agg(
        F.count("*").alias("checked"),
        (F.count(key) - F.count_distinct(key)).alias("repeat"),
        *[
            F.count_if(condition).alias(check)
            for check, condition in row_checks.items()
        ],
    )
    results = counts.unpivot("checked", ["repeat", *row_checks], "check_name", "failed")
    for check, count_df in orphan_counts.items():
        check_result = count_df.withColumn("check_name", F.lit(check))
        results = results.unionByName(check_result, allowMissingColumns=True)
    return results.withColumn("table_name", F.lit(table_name))


def input_quality_audit(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    site_events: DataFrame,
) -> DataFrame:
    """Count the rows failing each check. Checks are independent and rows are not deduplicated."""
    non_guest_orders = shop_orders.filter(F.isnotnull("customer_id"))
    table_audits = [
        _audit_table(
            "order_lines",
            order_lines,
            "line_id",
            {
                check: condition
                for check, condition in line_quality_checks().items()
                if check != "no_product"
            },
            {
                "no_order": _count_orphan_rows(order_lines, "order_id", shop_orders),
                "no_product": _count_orphan_rows(order_lines, "product_id", products),
            },
        ),
        _audit_table(
            "shop_orders",
            shop_orders,
            "order_id",
            {"guest": F.isnull("customer_id"), "no_date": F.isnull("ordered_at")},
            {
                "no_customer": _count_orphan_rows(
                    non_guest_orders, "customer_id", customers
                )
            },
        ),
        _audit_table(
            "site_events", site_events, "event_id", delivery_quality_checks(), {}
        ),
    ]
    return (
        reduce(DataFrame.unionByName, table_audits)
        .withColumn("checked", F.max("checked").over(Window.partitionBy("table_name")))
        .withColumn("failed_share", safe_divide("failed", "checked"))
        .select("table_name", "check_name", "checked", "failed", "failed_share")
    )
