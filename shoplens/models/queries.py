"""Entry points for the modelling jobs, which read from a folder of raw tables.

Each job writes its model, test results and scores to an output folder and returns its main table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import Period
from shoplens.models import (
    categories,
    churn,
    clusters,
    customer_value,
    forecast,
    promotion_effects,
    promotion_planning,
    propensity,
    recommendations,
    repeat_odds,
    uplift,
)
from shoplens.models.classifiers import evaluate_classifier
from shoplens.models.snapshots import (
    CURRENT,
    TEST,
    TRAINING,
    customer_snapshots,
    snapshot,
)
from shoplens.operators.retention.histories import customer_totals
from shoplens.operators.retention.rfm import MEASURES
from shoplens.shop import Shop
from shoplens.sources.checkpoints import materialize
from shoplens.sources.reports import OutputFolder

UPLIFT_TEST_FROM = date(2024, 7, 1)


def churn_prediction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict churn (no order for 180 days) and return the test scores for the last 180 days."""
    writer = OutputFolder(spark, output)
    snapshots = customer_snapshots(Shop(spark, folder).orders("segment"))
    training = snapshot(snapshots, *TRAINING)
    method = "recency alone" if training.isEmpty() else "logistic regression"
    model = churn.fit_churn_model(training)
    writer.model("churn_model", model)

    current_scores = churn.score_churn(model, snapshot(snapshots, CURRENT))
    writer.table("churn_scores", current_scores.drop("churned"))
    test_scores = writer.table(
        "churn_test", churn.score_churn(model, snapshot(snapshots, TEST))
    )
    metrics = evaluate_classifier(test_scores, "churned", "churn_probability")
    writer.table("churn_metrics", metrics.withColumn("method", F.lit(method)))
    return test_scores


def customer_value_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict 180-day revenue per customer and return the test predictions for the last 180 days."""
    writer = OutputFolder(spark, output)
    snapshots = customer_snapshots(Shop(spark, folder).orders("segment"))
    typical_cents = customer_value.typical_order_cents(snapshot(snapshots, TEST))
    model = customer_value.fit_value_model(
        snapshot(snapshots, *TRAINING), typical_cents
    )
    writer.model("value_model", model)

    current_predictions = customer_value.predict_value(
        model, snapshot(snapshots, CURRENT)
    )
    writer.table("value_predictions", current_predictions.drop("actual_cents"))
    test_predictions = writer.table(
        "value_test", customer_value.predict_value(model, snapshot(snapshots, TEST))
    )
    writer.table("value_metrics", customer_value.value_metrics(test_predictions))
    return test_predictions


def customer_clusters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and monetary value."""
    writer = OutputFolder(spark, output)
    totals = customer_totals(Shop(spark, folder).orders())
    customers = materialize(totals.select("customer_id", *MEASURES))
    if customers.isEmpty():
        empty_result = customers.withColumn("cluster_no", F.lit(None).cast("long"))
        return writer.table("customer_clusters", empty_result)
    model = clusters.fit_clusters(customers)
    writer.model("cluster_model", model)
    profiles = writer.table(
        "cluster_profiles", clusters.cluster_profiles(model, customers)
    )
    return writer.table(
        "customer_clusters", clusters.assign_clusters(model, customers, profiles)
    )


def product_recommendations(
    spark: SparkSession, folder: str, output: str | None = None, holdout_days: int = 180
) -> DataFrame:
    """Recommend ten new products to each customer and evaluate them on the last ``holdout_days``.

    Set ``holdout_days`` to 0 to train on all the data and produce recommendations for live use.
    """
    writer = OutputFolder(spark, output)
    history, holdout = recommendations.split_purchases(
        Shop(spark, folder).sales(), holdout_days
    )
    neighbours = writer.table(
        "product_neighbours", recommendations.fit_neighbours(history)
    )
    popularity = writer.table(
        "product_popularity", recommendations.fit_popularity(history)
    )

    model_recs = recommendations.recommend(history, neighbours, popularity)
    model_recs = writer.table("recommendations", model_recs)
    baseline_recs = recommendations.recommend_popular(history, popularity)
    model_hits, baseline_hits = (
        recommendations.count_hits(recs, holdout).withColumn("method", F.lit(method))
        for method, recs in (
            ("neighbours", model_recs),
            ("best_sellers", baseline_recs),
        )
    )
    writer.table("recommendation_hits", model_hits.unionByName(baseline_hits))
    return model_recs


def session_purchase_propensity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict conversion at a session's first add-to-cart and return the last three weeks' scores."""
    shop = Shop(spark, folder)
    writer = OutputFolder(spark, output)
    events = shop.events(*propensity.EVENT_FIELDS)
    training, test = propensity.split_cart_sessions(events, shop.table("products"))
    model = propensity.fit_propensity_model(training)
    writer.model("propensity_model", model)

    scores = writer.table("propensity_scores", propensity.score_sessions(model, test))
    writer.table(
        "propensity_metrics",
        evaluate_classifier(scores, "purchased", "purchase_probability"),
    )
    return scores


def campaign_uplift(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    test_from: date = UPLIFT_TEST_FROM,
) -> DataFrame:
    """Train an uplift model on earlier campaigns and return the scores for later sends."""
    shop = Shop(spark, folder)
    writer = OutputFolder(spark, output)
    training, test = uplift.split_campaign_examples(
        shop.table("campaign_sends"),
        shop.orders(),
        shop.table("shop_customers"),
        test_from,
    )
    models = uplift.fit_response_models(training)
    for group, model in models.items():
        writer.model(f"{group}_response_model", model)

    scores = writer.table("uplift_scores", uplift.score_uplift(models, test))
    writer.table("uplift_deciles", uplift.effect_by_decile(scores))
    return scores


def repeat_purchase_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how a first order's discount, value, breadth and returns relate to repeat purchases."""
    return repeat_odds.repeat_purchase_drivers(Shop(spark, folder).orders())


def revenue_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Forecast each category's next four weeks of revenue and return a backtest on the last four."""
    shop = Shop(spark, folder)
    writer = OutputFolder(spark, output)
    backtest, future_forecast = forecast.revenue_forecast(
        shop.sales("category"), shop.table("promotions")
    )
    writer.table("revenue_forecast", future_forecast)
    writer.table("forecast_errors", forecast.forecast_errors(backtest))
    return writer.table("forecast_test", backtest)


def category_imputation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each product's category from the other products and impute missing categories."""
    products = Shop(spark, folder).table("products")
    writer = OutputFolder(spark, output)
    model = writer.table("category_model", categories.fit_category_model(products))
    predictions = writer.table(
        "category_predictions", categories.predict_categories(products, model)
    )
    writer.table("category_accuracy", categories.category_accuracy(predictions))
    writer.table("products", categories.impute_categories(products, predictions))
    return predictions


def _load_promotion_inputs(shop: Shop) -> list[DataFrame]:
    table_names = ("promotions", "price_changes", "products")
    return [shop.sales("category", "unit_cost"), *map(shop.table, table_names)]


def promotion_causal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each promotion's incremental revenue, with a confidence interval.

    The estimate is net of seasonality, overlapping promotions and demand shifted from other weeks
    or categories.
    """
    return promotion_effects.promotion_causal_effect(
        *_load_promotion_inputs(Shop(spark, folder))
    )


def promotion_plan(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period | None = None,
    budget_cents: int | None = None,
) -> DataFrame:
    """Plan next quarter's promotions to maximise incremental margin within a discount budget.

    Categories that are ineligible for planning are written to a separate table.
    """
    inputs = _load_promotion_inputs(Shop(spark, folder))
    writer = OutputFolder(spark, output)
    writer.table(
        "unpriced_categories", promotion_planning.unpriced_categories(*inputs[:2])
    )
    plan = promotion_planning.promotion_plan(
        *inputs, period=period, budget_cents=budget_cents
    )
    return writer.table("promotion_plan", plan)
