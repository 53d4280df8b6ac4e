"""Promotion calendar optimisation: maximise margin within a discount budget.

Each promotion lasts one week. The demand model scores every combination of category, week and
discount depth, accounting for cost of goods, the post-promotion dip and cannibalisation of other
categories. The plan is the set of options with the highest incremental margin within the budget.
"""

from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require, require_columns
from shoplens.functions.dates import Period, quarter_start
from shoplens.functions.numbers import (
    BASIS_POINTS,
    null_to_zero,
    safe_divide,
    sum_if,
    sums,
)
from shoplens.models import demand
from shoplens.models.knapsack import PromotionOption, solve_knapsack
from shoplens.operators.common.series import reporting_date
from shoplens.operators.sales.margins import with_costs
from shoplens.sources.checkpoints import materialize

DISCOUNT_DEPTHS_BP = (1000, 1500, 2000, 2500, 3000, 3500, 4000)

_WEEK_DAYS = 7
_QUARTER_DAYS = 91


def _daily_costs(sales: DataFrame) -> DataFrame:
    """Sum gross sales, discounts, cost of goods and sales with a known cost by category and date."""
    require_columns(sales, "category", "order_date", "gross_cents", "discount_cents")
    return (
        with_costs(sales)
        .groupBy("category", "order_date")
        .agg(
            *sums("gross_cents", "discount_cents", "cost_cents"),
            sum_if(F.isnotnull("cost_cents"), "gross_cents").alias("costed_cents"),
        )
    )


def _has_own_offer(running_only: bool) -> Column:
    def is_own_offer(offer: Column) -> Column:
        return (offer["category"] == F.col("category")) & (
            offer["running"] | (not running_only)
        )

    return F.exists("offers", is_own_offer).eqNullSafe(True)


def _cost_and_discount_rates(panel: DataFrame) -> DataFrame:
    """Return cost and baseline discount as fractions of list price, per category with known costs."""
    is_non_promo = ~_has_own_offer(running_only=True)
    usual_discount = safe_divide(
        sum_if(is_non_promo, "discount_cents"), sum_if(is_non_promo, "gross_cents")
    )
    return (
        panel.groupBy("category")
        .agg(
            safe_divide(F.sum("cost_cents"), F.sum("costed_cents")).alias("cost_share"),
            null_to_zero(usual_discount).alias("usual_discount"),
        )
        .dropna()
    )


def _build_promotion_options(
    planning_panel: DataFrame, promotions: DataFrame, depths_bp: Sequence[int]
) -> DataFrame:
    """Estimate incremental revenue, margin and discounts per category, available week and depth.

    To avoid extrapolating, depths above the category's historical maximum are excluded. Net losses
    in other categories are counted, but net gains there are considered unreliable and ignored.
    """
    depth = F.col("discount_bp") / BASIS_POINTS
    usual_discount = F.col("usual_discount")

    def predict_with_offer(own_category: bool, running: bool) -> Column:
        category = (
            F.col("category")
            if own_category
            else F.concat(F.lit("other than "), "category")
        )
        offer = F.struct(
            F.lit(None).cast("long").alias("promo_id"),
            category.alias("category"),
            depth.alias("depth"),
            F.lit(False).alias("coded"),
            F.lit(running).alias("running"),
        )
        offers = F.coalesce(F.array_append("offers", offer), F.array(offer))
        return demand.predict_demand(demand.features(offers))

    scenarios = {
        "plain": demand.predict_demand(demand.features()),
        "promoted": predict_with_offer(own_category=True, running=True),
        "dipped": predict_with_offer(own_category=True, running=False),
        "rivalled": predict_with_offer(own_category=False, running=True),
    }
    baseline = F.col("plain")
    net_ratio = 1 - usual_discount
    added_discount = (
        F.col("promoted") * F.greatest(depth, usual_discount)
        - baseline * usual_discount
    )
    added_gross = F.col("promoted") - baseline
    cross_margin = (F.col("rivalled") - baseline) * (net_ratio - F.col("cost_share"))
    other_categories_margin = (
        F.sum(cross_margin).over(Window.partitionBy("day", "discount_bp"))
        - cross_margin
    )
    daily_window = Window.partitionBy("category", "discount_bp").orderBy("day")
    dip = F.lead(F.least(F.col("dipped") - baseline, F.lit(0.0)), _WEEK_DAYS).over(
        daily_window
    )
    added_revenue = added_gross - added_discount + F.col("dip") * net_ratio
    added_cost = (added_gross + F.col("dip")) * F.col("cost_share")

    max_depths = promotions.groupBy("category").agg(
        F.max("discount_bp").alias("deepest_bp")
    )
    return (
        planning_panel.withColumn(
            "discount_bp", F.explode(F.lit(list(depths_bp)).cast("array<long>"))
        )
        .withColumns(scenarios)
        .withColumns({"elsewhere": other_categories_margin, "dip": dip})
        .join(max_depths, "category")
        .filter(F.col("discount_bp") <= F.col("deepest_bp"))
        .filter(F.col("planned") & ~_has_own_offer(running_only=False))
        .withColumn(
            "start_date", F.date_sub("day", F.datediff("day", "opening") % _WEEK_DAYS)
        )
        .groupBy("category", "start_date", "discount_bp")
        .agg(
            F.count("*").alias("days"),
            F.ceil(F.sum(added_discount)).alias("added_discount_cents"),
            F.sum(added_revenue).alias("added_revenue_cents"),
            (
                F.sum(added_revenue - added_cost)
                + F.least(F.sum("elsewhere"), F.lit(0.0))
            ).alias("margin"),
        )
        .filter((F.col("days") == _WEEK_DAYS) & (F.col("added_discount_cents") > 0))
        .filter(F.col("margin") > 0)
    )


def _select_within_budget(
    options: DataFrame, budget_cents: int, spacing: timedelta
) -> DataFrame:
    """Select the options that maximise margin within the budget.

    There is only one option per category, week and depth, so collecting them to the driver is safe.
    """
    sort_keys = ("category", "start_date", "discount_bp")
    table = options.toArrow().sort_by([(name, "ascending") for name in sort_keys])
    columns = table.select(
        ["category", "start_date", "added_discount_cents", "margin"]
    ).to_pydict()
    selected_indices = solve_knapsack(
        [PromotionOption(*row) for row in zip(*columns.values())], budget_cents, spacing
    )
    plan = options.sparkSession.createDataFrame(
        table.take(pa.array(selected_indices, pa.int64()))
    )
    return plan.withColumn("budget_cents", F.lit(budget_cents).cast("long"))


def unpriced_categories(
    sales: DataFrame,
    promotions: DataFrame,
    depths_bp: Sequence[int] = DISCOUNT_DEPTHS_BP,
) -> DataFrame:
    """Return the categories that have sales but are ineligible for planning, with the ``reason``."""
    category_totals = materialize(
        _daily_costs(sales)
        .groupBy("category")
        .agg(*sums("costed_cents"), F.max("order_date").alias("order_date"))
    )
    max_depths = (
        promotions.filter(
            F.col("start_date") <= reporting_date(category_totals, "order_date")
        )
        .groupBy("category")
        .agg(F.max("discount_bp").alias("deepest_bp"))
    )
    reason = F.when(F.col("costed_cents") == 0, "no unit costs").when(
        null_to_zero("deepest_bp") < min(depths_bp),
        "never promoted at any depth on offer",
    )
    return (
        category_totals.join(max_depths, "category", "left")
        .select("category", reason.alias("reason"))
        .dropna()
    )


def promotion_plan(
    sales: DataFrame,
    promotions: DataFrame,
    price_changes: DataFrame,
    products: DataFrame,
    period: Period | None = None,
    budget_cents: int | None = None,
    depths_bp: Sequence[int] = DISCOUNT_DEPTHS_BP,
    spacing: timedelta = timedelta(weeks=4),
) -> DataFrame:
    """Return proposed promotions with their expected incremental discounts, revenue and margin.

    The period defaults to the calendar quarter after that of the latest order, and the budget to
    the promotional discounts given in the last 91 days. Weeks that overlap a category's existing
    promotions or their post-promotion dips are skipped. Weeks are aligned to the period's first
    day, and a category's promotions start at least ``spacing`` apart.
    """
    require(bool(depths_bp), "name at least one depth")
    require(
        all(0 < depth < BASIS_POINTS for depth in depths_bp),
        "depths must lie within 0-100%",
    )
    require(budget_cents is None or budget_cents >= 0, "the budget cannot be negative")
    require(
        spacing.days >= 2 * _WEEK_DAYS,
        "the spacing must cover a promotion and the dip after it",
    )
    daily_totals = materialize(_daily_costs(sales))
    latest_date = reporting_date(daily_totals, "order_date")
    period_start = (
        F.lit(period.first) if period else F.add_months(quarter_start(latest_date), 3)
    )
    period_end = (
        F.lit(period.last) if period else F.date_sub(F.add_months(period_start, 3), 1)
    )
    panel = demand.build_daily_panel(
        daily_totals,
        promotions,
        F.date_add(F.greatest(period_end, latest_date), _WEEK_DAYS),
    )
    panel = materialize(
        demand.with_price_levels(panel, price_changes, products).withColumns(
            {
                "origin": latest_date,
                "opening": period_start,
                "planned": F.col("day") <= period_end,
            }
        )
    )

    planning_panel = (
        panel.filter(F.col("day") >= F.col("opening"))
        .join(
            demand.fit_demand_model(panel, "gross_cents").select("category", "weights"),
            "category",
        )
        .join(_cost_and_discount_rates(panel), "category")
    )
    is_recent = F.datediff("origin", "day") < _QUARTER_DAYS
    recent_promo_spend = sum_if(
        is_recent & _has_own_offer(running_only=True), "discount_cents"
    )
    if budget_cents is None:
        budget_cents = int(panel.agg(recent_promo_spend).first()[0])
    past_promotions = promotions.filter(F.col("start_date") <= latest_date)
    return _select_within_budget(
        _build_promotion_options(
            planning_panel, past_promotions, sorted(set(depths_bp))
        ),
        budget_cents,
        spacing,
    ).select(
        "category",
        "start_date",
        F.date_add("start_date", _WEEK_DAYS - 1).alias("end_date"),
        "discount_bp",
        "added_discount_cents",
        F.round("added_revenue_cents").cast("long").alias("added_revenue_cents"),
        F.round("margin").cast("long").alias("added_margin_cents"),
        "budget_cents",
    )
