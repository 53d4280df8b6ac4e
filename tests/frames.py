"""Helpers for building small DataFrames for tests with hand-computed results."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplens.sources.schemas import SCHEMAS

MONDAY = datetime(2024, 3, 4)

_EVENTS_SCHEMA = (
    "event_id long, user_id long, ts timestamp_ntz, event_type string, value_cents long, "
    "product_id long, customer_id long, order_id long, device_kind string, search_term string, "
    "landing_url string"
)
_SALES_SCHEMA = (
    "order_id long, customer_id long, product_id long, order_date date, ordered_at timestamp_ntz, "
    "brand string, category string, segment string, quantity long, gross_cents long, "
    "discount_bp long, discount_cents long, net_cents long, returned boolean, "
    "unit_cost decimal(12,2)"
)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given ``timedelta`` offset from midnight on ``MONDAY``."""
    return MONDAY + timedelta(**offset)


def day(offset_days: int) -> date:
    """Return the date ``offset_days`` days after ``MONDAY``."""
    return at(days=offset_days).date()


class FrameFactory:
    """Builds test DataFrames from column names and rows of values."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def of(self, schema: str, rows: Iterable[Sequence]) -> DataFrame:
        """Build a DataFrame with the given DDL schema."""
        struct = StructType.fromDDL(schema)
        return self._build(struct, _rows_to_dicts(" ".join(struct.names), rows))

    def raw(self, table: str, columns: str, rows: Iterable[Sequence]) -> DataFrame:
        """Build a raw table, leaving unspecified columns null."""
        return self._build(SCHEMAS[table], _rows_to_dicts(columns, rows))

    def events(self, columns: str, rows: Iterable[Sequence]) -> DataFrame:
        """Build cleaned events, defaulting to views by a single user with sequential event IDs."""
        defaults = {"user_id": 1, "ts": MONDAY, "event_type": "view", "value_cents": 0}
        records = [
            {"event_id": i} | defaults | row
            for i, row in enumerate(_rows_to_dicts(columns, rows))
        ]
        return self._build(StructType.fromDDL(_EVENTS_SCHEMA), records)

    def sales(self, columns: str, rows: Iterable[Sequence]) -> DataFrame:
        """Build sales lines, defaulting to one order per line so they can also serve as orders."""
        defaults = {
            "customer_id": 1,
            "product_id": 1,
            "order_date": day(0),
            "brand": "a",
            "category": "a",
            "segment": "personal",
            "quantity": 1,
            "discount_bp": 0,
            "discount_cents": 0,
            "net_cents": 100,
            "returned": False,
        }
        records = [
            {"order_id": i} | defaults | row
            for i, row in enumerate(_rows_to_dicts(columns, rows))
        ]
        for record in records:
            record.setdefault(
                "ordered_at", datetime.combine(record["order_date"], time())
            )
            record["order_date"] = record["ordered_at"].date()
            record["gross_cents"] = record["net_cents"] + record["discount_cents"]
        return self._build(StructType.fromDDL(_SALES_SCHEMA), records)

    def _build(self, schema: StructType, records: list[dict]) -> DataFrame:
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        return self.spark.createDataFrame(table, schema)


def _rows_to_dicts(columns: str, rows: Iterable[Sequence]) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]
