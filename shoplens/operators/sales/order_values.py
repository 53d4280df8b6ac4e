"""Distribution of order values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns, require_positive
from shoplens.functions.dates import month_start


def approx_order_value_percentiles(
    orders: DataFrame,
    by: str = "segment",
    percents: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of order value per month and group.

    Each result is an actual order value with a relative rank error of at most ``1 / accuracy``.
    The quantile sketches are built map-side and stay small regardless of group size.
    """
    require_columns(orders, by, "order_date", "net_cents")
    require_positive(accuracy=accuracy)
    require(
        all(0 <= percent <= 100 for percent in percents),
        "percents must lie in 0 to 100",
    )
    estimates = F.percentile_approx(
        "net_cents", [percent / 100 for percent in percents], accuracy
    )
    return orders.groupBy(month_start("order_date").alias("month"), by).agg(
        F.count("*").alias("orders"),
        *[
            estimates[i].alias(f"p{percent}_cents")
            for i, percent in enumerate(percents)
        ],
    )
