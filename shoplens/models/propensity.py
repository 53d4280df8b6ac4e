"""Session purchase propensity, predicted as of the session's first add-to-cart event."""

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import date_of, seconds_between
from shoplens.functions.numbers import sum_if
from shoplens.functions.text import marketing_channel
from shoplens.models.classifiers import fit_classifier, with_probability
from shoplens.operators.behaviour.sessions import (
    SESSION_KEY,
    SLOT_KEY,
    event_order_key,
    assign_session_numbers,
    aggregate_slot_spans,
    with_time_slots,
)
from shoplens.operators.common.lookups import with_attributes
from shoplens.operators.common.series import scalar_aggregate
from shoplens.operators.common.windows import with_range_blocks
from shoplens.operators.prepare.events import is_type
from shoplens.sources.checkpoints import materialize

EVENT_FIELDS = (
    "value_cents",
    "product_id",
    "customer_id",
    "device_kind",
    "landing_url",
)

_COUNTED_EVENT_TYPES = {"views": "view", "clicks": "click", "searches": "search"}
_LOG_SCALED_COLUMNS = (
    *_COUNTED_EVENT_TYPES,
    "seconds",
    "session_no",
    "earlier_purchases",
    "value_cents",
)
_FEATURES = (
    *[f"log_{name}" for name in _LOG_SCALED_COLUMNS],
    *("first_visit", "has_bought", "signed_in", "channel", "device_kind", "category"),
)


def _build_slot_spans(events: DataFrame) -> DataFrame:
    """Build sessionised slot spans, split after each slot's first cart event so none crosses it."""
    cart = F.struct("ts", "event_id", "product_id", "value_cents", "device_kind")
    landing = F.struct("ts", "event_id", "channel")
    slot_window = Window.partitionBy(*SLOT_KEY, "block")
    first_cart = F.min(F.when(is_type("cart"), event_order_key())).over(slot_window)
    channel = F.when(F.isnotnull("landing_url"), marketing_channel("landing_url"))
    events_with_blocks = with_range_blocks(
        events.withColumn("channel", channel).drop("landing_url"), ["user_id", "ts"]
    )
    events_with_slots = with_time_slots(events_with_blocks).withColumn(
        "after_cart", event_order_key() > first_cart
    )
    spans = aggregate_slot_spans(
        events_with_slots,
        F.min(event_order_key()).alias("position"),
        F.min(F.when(is_type("cart"), cart)).alias("cart"),
        F.min(F.when(F.isnotnull("channel"), landing)).alias("landing"),
        F.bool_or(F.isnotnull("customer_id")).alias("signed_in"),
        F.count_if(is_type("purchase")).alias("purchases"),
        *[
            F.count_if(is_type(event_type)).alias(name)
            for name, event_type in _COUNTED_EVENT_TYPES.items()
        ],
        by=["block", "after_cart"],
    )
    return assign_session_numbers(spans)


def _sessions(events: DataFrame) -> DataFrame:
    """Return each session's first ``cart``, features as of that event and any later purchase date."""
    is_up_to_cart = F.col("position") <= F.struct("cart.ts", "cart.event_id")
    purchase_span_start = F.when(
        ~is_up_to_cart & (F.col("purchases") > 0), F.col("started_at")
    )
    cumulative_window = Window.partitionBy("user_id").orderBy("position")
    return (
        _build_slot_spans(events)
        .withColumn("purchases_so_far", F.sum("purchases").over(cumulative_window))
        .withColumn("cart", F.min("cart").over(Window.partitionBy(*SESSION_KEY)))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min("cart").alias("cart"),
            F.min(F.when(is_up_to_cart, F.col("landing")))["channel"].alias("channel"),
            F.bool_or(is_up_to_cart & F.col("signed_in")).alias("signed_in"),
            F.max(F.when(is_up_to_cart, F.col("purchases_so_far"))).alias(
                "earlier_purchases"
            ),
            *[sum_if(is_up_to_cart, name).alias(name) for name in _COUNTED_EVENT_TYPES],
            date_of(F.min(purchase_span_start)).alias("bought_on"),
        )
    )


def split_cart_sessions(
    events: DataFrame, products: DataFrame, test_days: int = 21
) -> tuple[DataFrame, DataFrame]:
    """Split sessions with a cart event into training and test sets, testing on the last ``test_days``.

    To prevent label leakage, a training example is labelled ``purchased`` only if the purchase also
    happened before the test period.
    """
    require_columns(events, *EVENT_FIELDS)
    require_positive(test_days=test_days)
    sessions = materialize(_sessions(events))
    test_start = date_of(
        scalar_aggregate(sessions, F.max("ended_at")) - timedelta(days=test_days - 1)
    )
    cart_sessions = (
        sessions.filter(F.isnotnull("cart"))
        .select("*", "cart.*")
        .withColumn("seconds", seconds_between("started_at", "ts"))
        .withColumns(
            {
                f"log_{name}": F.log1p(F.greatest(name, F.lit(0)))
                for name in _LOG_SCALED_COLUMNS
            }
        )
        .withColumn("first_visit", F.col("session_no") == 1)
        .withColumn("has_bought", F.col("earlier_purchases") > 0)
    )
    cart_sessions = with_attributes(cart_sessions, products, "product_id", ["category"])
    training = cart_sessions.filter(date_of("ts") < test_start)
    test = cart_sessions.filter(date_of("started_at") >= test_start)
    return (
        training.withColumn(
            "purchased", (F.col("bought_on") < test_start).eqNullSafe(True)
        ),
        test.withColumn("purchased", F.isnotnull("bought_on")),
    )


def fit_propensity_model(sessions: DataFrame) -> PipelineModel:
    """Fit a purchase classifier on session activity, user history and the product in the cart."""
    return fit_classifier(sessions, _FEATURES, "purchased", penalty=0.01)


def score_sessions(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Return each session's purchase probability, keyed by the ID of its first cart event."""
    scored = with_probability(model, sessions, "purchase_probability")
    return scored.select("event_id", "user_id", "purchased", "purchase_probability")
