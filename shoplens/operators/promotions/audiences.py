"""Promotion audience segmentation and repeat purchase rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import days_between
from shoplens.functions.numbers import safe_divide
from shoplens.operators.common.series import reporting_date
from shoplens.operators.promotions.lift import is_promotion_active
from shoplens.operators.retention.histories import customer_window
from shoplens.sources.checkpoints import materialize


def promotion_audiences(
    sales: DataFrame,
    promotions: DataFrame,
    lapse_days: int = 180,
    return_days: int = 90,
) -> DataFrame:
    """Segment each promotion's buyers into ``new``, ``active`` or ``lapsed``, with repeat rates.

    A buyer is a customer with a discounted line in the category during the promotion, classified
    as of the first such day. The repeat rate covers only buyers observed for ``return_days`` since.
    A promotion that attracts mostly active customers subsidises orders they would place anyway.
    """
    require_columns(sales, "customer_id", "order_date", "category", "discount_bp")
    require_columns(promotions, "promo_id", "category", "start_date", "end_date")
    require_positive(lapse_days=lapse_days, return_days=return_days)
    window = customer_window("order_date")
    purchase_days = materialize(
        sales.groupBy("customer_id", "order_date")
        .agg(
            F.collect_set(F.when(F.col("discount_bp") > 0, F.col("category"))).alias(
                "discounted"
            )
        )
        .withColumn(
            "days_away", days_between(F.lag("order_date").over(window), "order_date")
        )
        .withColumn(
            "days_to_next",
            days_between("order_date", F.lead("order_date").over(window)),
        )
    )
    buyer_state = (
        F.when(F.isnull("days_away"), "new")
        .when(F.col("days_away") > lapse_days, "lapsed")
        .otherwise("active")
    )
    is_fully_observed = (
        days_between("order_date", reporting_date(purchase_days, "order_date"))
        >= return_days
    )
    has_repeat_order = F.col("days_to_next") <= return_days
    return (
        purchase_days.withColumn("category", F.explode("discounted"))
        .join(
            promotions.select("promo_id", "category", "start_date", "end_date"),
            "category",
        )
        .filter(is_promotion_active("order_date"))
        .groupBy("promo_id", "customer_id")
        .agg(F.min(F.struct("order_date", "days_away", "days_to_next")).alias("first"))
        .select("promo_id", "first.*")
        .withColumn("observed", is_fully_observed)
        .groupBy("promo_id", buyer_state.alias("buyer_state"))
        .agg(
            F.count("*").alias("buyers"),
            F.count_if("observed").alias("observed"),
            F.count_if(F.col("observed") & has_repeat_order).alias("repeaters"),
        )
        .withColumn("repeat_rate", safe_divide("repeaters", "observed"))
    )
