"""Product revenue rankings and ABC classification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns, require_positive
from shoplens.functions.numbers import safe_divide, sums, to_wide_decimal
from shoplens.operators.common.ranking import with_running_total, top_k_per_group
from shoplens.operators.common.series import scalar_aggregate
from shoplens.sources.checkpoints import materialize


def top_products(sales: DataFrame, by: str = "category", k: int = 5) -> DataFrame:
    """Return each group's top ``k`` products by revenue, with their share of the group total."""
    require_columns(sales, by, "product_id", "net_cents")
    require_positive(k=k)
    revenue = materialize(sales.groupBy(by, "product_id").agg(*sums("net_cents")))
    group_totals = revenue.groupBy(by).agg(F.sum("net_cents").alias("group_cents"))
    return (
        top_k_per_group(revenue, [by], [F.desc("net_cents"), "product_id"], k)
        .join(group_totals, by)
        .withColumn("revenue_share", safe_divide("net_cents", "group_cents"))
        .select(by, "rank_no", "product_id", "net_cents", "revenue_share")
    )


def abc_classes(
    sales: DataFrame, entity: str = "product_id", cuts_pct: tuple[int, int] = (80, 95)
) -> DataFrame:
    """Classify products, or any other entity, by cumulative revenue share.

    In descending revenue order, an entity is ``A`` if the combined share of the preceding entities
    is below the first threshold in ``cuts_pct``, ``B`` if below the second, and ``C`` otherwise.
    """
    require_columns(sales, entity, "net_cents")
    require(0 <= cuts_pct[0] <= cuts_pct[1] <= 100, "cuts_pct must rise from 0 to 100")
    revenue = materialize(sales.groupBy(entity).agg(*sums("net_cents")))
    ranked = with_running_total(
        revenue.withColumn("falling", -F.col("net_cents")),
        ["falling", entity],
        F.col("net_cents"),
        "running_cents",
    ).withColumn("total_cents", scalar_aggregate(revenue, F.sum("net_cents")))

    def is_preceding_share_below(percent: int) -> Column:
        preceding_cents = to_wide_decimal(F.col("running_cents") - F.col("net_cents"))
        return preceding_cents * 100 < to_wide_decimal("total_cents") * percent

    abc_class = F.when(is_preceding_share_below(cuts_pct[0]), "A").when(
        is_preceding_share_below(cuts_pct[1]), "B"
    )
    return ranked.select(
        entity,
        "net_cents",
        safe_divide("running_cents", "total_cents").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )
