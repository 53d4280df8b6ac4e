"""Point-in-time customer features at several cutoff dates, with the outcomes that followed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import days_between
from shoplens.functions.numbers import sum_if
from shoplens.sources.checkpoints import materialize, write_scratch_table

HORIZON_DAYS = 180
# The current snapshot is as of the latest order date, and the test snapshot one horizon earlier.
# All training outcome windows end at or before the start of the test outcome window.
CURRENT, TEST, TRAINING = 0, 1, (2, 3, 4, 5)

HABIT_FEATURES = (
    "log_recency",
    "recency_years",
    "log_tenure",
    "rarity",
    "recent_rarity",
    "log_overdue",
    "shortness",
)


def _snapshot_windows(history_days: int, horizon_days: int) -> list[tuple[int, int]]:
    """Return each snapshot's offset from the latest order date and outcome window length, in days.

    Training uses the full horizon, capped at half the history before the test snapshot. It also
    uses windows of half that length, so that a model can learn how outcomes grow with time and
    extrapolate to the full horizon.
    """
    train_horizon = min(horizon_days, (history_days - horizon_days) // 2)
    half_horizon = (train_horizon + 1) // 2
    relative_windows = [
        (train_horizon, train_horizon),
        (2 * train_horizon, train_horizon),
        (train_horizon, half_horizon),
        (half_horizon, half_horizon),
    ] * (train_horizon > 0)
    train_windows = [
        (horizon_days + offset, length) for offset, length in relative_windows
    ]
    return [(0, horizon_days), (horizon_days, horizon_days), *train_windows]


def customer_snapshots(
    orders: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build one row per ``snapshot`` and customer with an order by its cutoff, in one aggregation.

    ``next_orders`` and ``actual_cents`` cover the ``outlook`` days after the cutoff. All other
    columns, including the ``HABIT_FEATURES`` used for training, use only orders up to the cutoff.
    """
    columns = ("customer_id", "segment", "order_date", "net_cents")
    require_columns(orders, *columns)
    require_positive(horizon_days=horizon_days)
    orders = write_scratch_table(orders.select(*columns))
    min_date, max_date = orders.agg(F.min("order_date"), F.max("order_date")).first()
    windows = _snapshot_windows(
        (max_date - min_date).days if max_date else 0, horizon_days
    )
    offset_days, outcome_days = (
        F.lit(list(days))[F.col("snapshot")] for days in zip(*windows)
    )
    days_ago = days_between("order_date", F.lit(max_date).cast("date"))
    age = F.col("age")
    is_observed = age >= 0
    snapshots = (
        orders.withColumn("snapshot", F.explode(F.lit(list(range(len(windows))))))
        .withColumns({"age": days_ago - offset_days, "outlook": outcome_days})
        .filter(age >= -F.col("outlook"))
        .groupBy("snapshot", "outlook", "customer_id", "segment")
        .agg(
            F.count_if(is_observed).alias("orders"),
            F.min(F.when(is_observed, age)).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            sum_if(is_observed, F.exp(-age / horizon_days)).alias("recent_orders"),
            sum_if(is_observed, "net_cents").alias("net_cents"),
            sum_if(is_observed & (age < horizon_days), "net_cents").alias(
                "previous_cents"
            ),
            F.count_if(~is_observed).alias("next_orders"),
            sum_if(~is_observed, "net_cents").alias("actual_cents"),
        )
        .filter(F.col("orders") > 0)
    )

    recency = F.col("recency_days")
    tenure = F.col("tenure_days")
    recent_orders = F.col("recent_orders")
    # Pad each time span by half a horizon so that a short history cannot imply an extreme rate.
    mean_order_interval = (tenure - recency + horizon_days / 2) / F.col("orders")
    decayed_exposure = 1 - F.exp(-tenure / horizon_days) + 0.5
    features = {
        "log_recency": F.log1p(recency),
        "recency_years": recency / 365,
        "log_tenure": F.log1p(tenure),
        "rarity": 1 / F.col("orders"),
        "recent_rarity": 1 / (1 + recent_orders),
        "log_overdue": F.log1p(recency / mean_order_interval),
        # Saturates as the outcome window grows, as outcomes do, because some customers churn.
        "shortness": horizon_days / F.col("outlook") - 1,
        "pace": (recent_orders + 0.5) / decayed_exposure,
    }
    return materialize(snapshots.withColumns(features))


def snapshot(snapshots: DataFrame, *snapshot_ids: int) -> DataFrame:
    """Return the rows of the given snapshots."""
    return snapshots.filter(F.col("snapshot").isin(*snapshot_ids))
