"""Revenue concentration across customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.functions.numbers import integer_divide, safe_divide, sums
from shoplens.operators.common.ranking import with_rank
from shoplens.sources.checkpoints import materialize


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Split each year's buyers into deciles by descending spend, with their revenue shares."""
    require_columns(orders, "customer_id", "order_date", "net_cents")
    year = F.year("order_date").cast("long").alias("year")
    customer_spend = materialize(
        orders.groupBy(year, "customer_id").agg(*sums("net_cents"))
    )
    # One row per year of data, so always small enough to broadcast.
    buyer_counts = F.broadcast(customer_spend.groupBy("year").count())
    ranked = with_rank(customer_spend, "net_cents", "customer_id", keys=["year"])
    decile = integer_divide((F.col("place") - 1) * 10, F.col("count")) + 1
    year_total_cents = F.sum("net_cents").over(Window.partitionBy("year"))
    return (
        ranked.join(buyer_counts, "year")
        .groupBy("year", decile.alias("decile"))
        .agg(F.count("*").alias("buyers"), *sums("net_cents"))
        .withColumn("revenue_share", safe_divide("net_cents", year_total_cents))
    )
