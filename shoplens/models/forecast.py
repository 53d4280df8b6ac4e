"""Daily revenue forecast per category, accounting for planned promotions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_positive
from shoplens.functions.numbers import null_to_zero, sums
from shoplens.models import demand
from shoplens.operators.common.series import reporting_date
from shoplens.operators.promotions.lift import daily_category_totals
from shoplens.sources.checkpoints import materialize


def revenue_forecast(
    sales: DataFrame, promotions: DataFrame, horizon_days: int = 28
) -> tuple[DataFrame, DataFrame]:
    """Return a holdout backtest on the last ``horizon_days`` and a forecast for the next ones.

    The backtest includes the actual revenue and a seasonal naive baseline: the revenue on the same
    weekday in the last week of the training data.
    """
    require_positive(horizon_days=horizon_days)
    daily_totals = materialize(daily_category_totals(sales))
    latest_date = reporting_date(daily_totals, "order_date")
    panel = materialize(
        demand.build_daily_panel(
            daily_totals, promotions, F.date_add(latest_date, horizon_days)
        )
        .withColumn("held_out", F.explode(F.lit([horizon_days, 0])))
        .withColumn("origin", F.date_sub(latest_date, "held_out"))
    )
    days_ahead = F.datediff("day", "origin")
    weekday_window = Window.partitionBy("category", "origin", F.weekday("day"))
    naive_forecast = null_to_zero(
        F.sum(F.when(days_ahead <= 0, F.col("net_cents"))).over(weekday_window)
    )
    forecasts = materialize(
        panel.filter(days_ahead.between(-6, horizon_days))
        .withColumn("naive_cents", naive_forecast)
        .filter(days_ahead > 0)
        .join(demand.fit_demand_model(panel, "net_cents"), ["category", "origin"])
        .select(
            "held_out",
            "category",
            "day",
            F.col("net_cents").alias("actual_cents"),
            "naive_cents",
            demand.predict_demand(demand.features()).alias("forecast_cents"),
        )
    )
    is_backtest = F.col("held_out") > 0
    return (
        forecasts.filter(is_backtest).drop("held_out"),
        forecasts.filter(~is_backtest).select("category", "day", "forecast_cents"),
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Return each category's actual revenue and the total absolute error of model and baseline."""
    actual = F.col("actual_cents")
    return backtest.groupBy("category").agg(
        *sums("actual_cents"),
        F.sum(F.abs(F.col("forecast_cents") - actual)).alias("forecast_error_cents"),
        F.sum(F.abs(F.col("naive_cents") - actual)).alias("naive_error_cents"),
    )
