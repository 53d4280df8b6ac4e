"""Declared schemas of the raw tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_STRING = StringType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_MONEY = DecimalType(12, 2)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SCHEMAS = {
    "site_events": _struct(
        event_id=_LONG,
        user_id=_LONG,
        ts=_TIMESTAMP,
        received_at=_TIMESTAMP,
        event_type=_STRING,
        product_id=_LONG,
        amount=_MONEY,
        customer_id=_LONG,
        order_id=_LONG,
        search_term=_STRING,
        landing_url=_STRING,
        device=_struct(kind=_STRING, lang=_STRING),
    ),
    "event_exports": _struct(export_line_id=_LONG, file_name=_STRING, raw_line=_STRING),
    "shop_orders": _struct(
        order_id=_LONG,
        customer_id=_LONG,
        ordered_at=_TIMESTAMP,
        coupon_code=_STRING,
        loaded_at=_TIMESTAMP,
    ),
    "order_lines": _struct(
        line_id=_LONG,
        order_id=_LONG,
        product_id=_LONG,
        quantity=_LONG,
        gross_amount=_MONEY,
        discount=DecimalType(7, 4),
        returned=_BOOLEAN,
        loaded_at=_TIMESTAMP,
    ),
    "order_feed": _struct(message_id=_LONG, received_at=_TIMESTAMP, payload=_STRING),
    "products": _struct(
        product_id=_LONG,
        title=_STRING,
        brand=_STRING,
        category=_STRING,
        unit_cost=_MONEY,
        launched_on=_DATE,
        tags=ArrayType(_STRING),
        blurb=_STRING,
    ),
    "price_changes": _struct(
        change_id=_LONG, product_id=_LONG, valid_from=_TIMESTAMP, list_price=_MONEY
    ),
    "shop_customers": _struct(
        customer_id=_LONG,
        signed_up_at=_TIMESTAMP,
        email=_STRING,
        segment=_STRING,
        country=_STRING,
        tier=_STRING,
        opted_in=_BOOLEAN,
    ),
    "customer_updates": _struct(
        update_id=_LONG,
        customer_id=_LONG,
        changed_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
        closed=_BOOLEAN,
        tier=_STRING,
        country=_STRING,
        opted_in=_BOOLEAN,
    ),
    "campaign_sends": _struct(
        send_id=_LONG,
        campaign=_STRING,
        customer_id=_LONG,
        sent_at=_TIMESTAMP,
        treated=_BOOLEAN,
        offer_bp=_LONG,
        sent_via=_STRING,
    ),
    "promotions": _struct(
        promo_id=_LONG,
        title=_STRING,
        category=_STRING,
        start_date=_DATE,
        end_date=_DATE,
        discount_bp=_LONG,
        coupon_code=_STRING,
    ),
}
