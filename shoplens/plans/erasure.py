"""Anonymized copies of the customer tables that erase closed accounts but preserve sales totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.common.lookups import join_lookup
from shoplens.shop import Shop
from shoplens.sources.checkpoints import write_scratch_table
from shoplens.sources.reports import OutputFolder

# Table name -> (keys that link a row to a closed account, columns to mask in matching rows). If
# there are no columns to mask, matching rows are deleted.
_ERASURE_RULES = {
    "shop_customers": (["customer_id"], []),
    "customer_updates": (["customer_id"], []),
    "campaign_sends": (["customer_id"], []),
    "shop_orders": (["customer_id"], ["customer_id"]),
    "site_events": (
        ["customer_id", "user_id", "order_id"],
        ["customer_id", "user_id", "search_term", "landing_url"],
    ),
}
_REPORT_SCHEMA = "table_name string, rows_in long, rows_deleted long, rows_masked long, rows_out long"


def _flag_erased_rows(
    df: DataFrame, ids_by_key: Mapping[str, DataFrame], keys: list[str]
) -> DataFrame:
    """Add an ``erased`` flag that is true if any of the row's keys matches an ID to erase."""
    df = df.withColumn("erased", F.lit(False))
    for key in keys:
        joined_df = join_lookup(
            df, ids_by_key[key].withColumn("found", F.lit(True)), key
        )
        df = joined_df.withColumn(
            "erased", F.col("erased") | F.isnotnull("found")
        ).drop("found")
    return df


def find_ids_to_erase(shop: Shop) -> dict[str, DataFrame]:
    """Return the IDs of closed accounts, their orders and devices only they used, by key column."""
    closed_accounts_df = (
        shop.table("customer_updates").filter("closed").select("customer_id").distinct()
    )
    ids_by_key = {"customer_id": write_scratch_table(closed_accounts_df)}
    orders_df = _flag_erased_rows(
        shop.table("shop_orders"), ids_by_key, ["customer_id"]
    ).filter("erased")
    sign_ins_df = (
        shop.table("site_events").select("user_id", "customer_id").dropna().distinct()
    )
    by_device = _flag_erased_rows(sign_ins_df, ids_by_key, ["customer_id"]).groupBy(
        "user_id"
    )
    private_devices_df = by_device.agg(F.bool_and("erased").alias("erased")).filter(
        "erased"
    )
    return ids_by_key | {
        "order_id": write_scratch_table(orders_df.select("order_id").distinct()),
        "user_id": write_scratch_table(private_devices_df.select("user_id")),
    }


def account_erasure(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the customer tables without closed accounts and report deleted and masked row counts.

    The raw tables are not modified. The job fails if a written copy still references a closed
    account or one of its private devices.
    """
    shop = Shop(spark, folder)
    writer = OutputFolder(spark, output)
    ids_by_key = find_ids_to_erase(shop)
    report_rows = []
    for table_name, (keys, masked_columns) in _ERASURE_RULES.items():
        flagged_df = _flag_erased_rows(shop.table(table_name), ids_by_key, keys)
        mask_exprs = {
            column: F.when(~F.col("erased"), F.col(column)) for column in masked_columns
        }
        anonymized_df = (
            flagged_df.withColumns(mask_exprs)
            if masked_columns
            else flagged_df.filter("NOT erased")
        )
        written_df = writer.table(table_name, anonymized_df.drop("erased"))

        count_exprs = F.count("*"), F.count_if("erased")
        rows_in, rows_erased = flagged_df.agg(*count_exprs).first()
        pii_keys = [key for key in keys if key != "order_id"]
        rows_out, rows_leaked = (
            _flag_erased_rows(written_df, ids_by_key, pii_keys)
            .agg(*count_exprs)
            .first()
        )
        if rows_leaked:
            raise RuntimeError(
                f"{rows_leaked} rows of the copy of {table_name} still name closed accounts"
            )
        report_rows.append(
            (
                table_name,
                rows_in,
                *((0, rows_erased) if masked_columns else (rows_erased, 0)),
                rows_out,
            )
        )
    return writer.table(
        "erasure_report", spark.createDataFrame(report_rows, _REPORT_SCHEMA).coalesce(1)
    )
