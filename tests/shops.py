"""Small shop datasets for tests. All names, addresses and emails are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shoplens.sources.schemas import SCHEMAS

ONE_MICROSECOND = timedelta(microseconds=1)

_ORDER_START = datetime(2022, 1, 1)
_ORDER_DAYS = 1104
# The event log spans the spring DST transition in the test session's time zone.
_LOG_START = datetime(2024, 3, 1)
_CATEGORIES = ("rings", "Rings", "makeup", "향수")
_TIERS = ("basic", "silver", "gold", None)
_PRODUCTS, _CUSTOMERS, _ORDERS = 230, 120, 900


def write_raw_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables as Parquet. Omitted tables are empty and omitted fields are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def get_tables_as_of(
    tables: dict[str, list[dict]], as_of: datetime
) -> dict[str, list[dict]]:
    """Return a point-in-time snapshot of the tables, excluding rows ingested after ``as_of``."""

    def is_ingested(row: dict) -> bool:
        ingestion_columns = ("received_at", "loaded_at", "signed_up_at")
        return all(row.get(name, as_of) <= as_of for name in ingestion_columns)

    return {name: list(filter(is_ingested, rows)) for name, rows in tables.items()}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, hot keys, ties and gaps exactly at thresholds."""
    return _EdgeCaseDataGenerator(seed).tables()


class _EdgeCaseDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        return {
            "products": [self.product(n) for n in range(_PRODUCTS) if n != 3],
            "price_changes": [self.price_change(n) for n in range(150)],
            "promotions": [self.promotion(n) for n in range(40)],
            "shop_customers": [self.customer(n) for n in range(2, _CUSTOMERS)],
            "customer_updates": self.with_copies([self.update(n) for n in range(400)]),
            "campaign_sends": self.with_copies([self.send(n) for n in range(400)]),
            "shop_orders": self.with_copies(
                [self.order(n) for n in range(_ORDERS - 10)]
            ),
            "order_lines": self.with_copies(self.lines()),
            "site_events": self.with_copies(self.events()),
            "event_exports": [self.export_line(n) for n in range(200)],
            "order_feed": [self.message(n) for n in range(200)],
        }

    def pick(self, *values):
        return self.choice(values)

    def mostly(self, value, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.04 else value

    def skewed(self, size: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(size)

    def near(self, timestamp: datetime) -> datetime:
        return timestamp + self.pick(-1, 0, 0, 0, 1) * ONE_MICROSECOND

    def week(self) -> datetime:
        return _ORDER_START + timedelta(days=self.randrange(0, _ORDER_DAYS, 7))

    def money(self) -> Decimal:
        return Decimal(self.pick("0", "0.05", "10.05", "10.05", "20.10", "99.99"))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 5)
        )
        self.shuffle(rows)
        return rows

    def product(self, product_id: int) -> dict:
        return {
            "product_id": product_id,
            "title": f"product {product_id}",
            "brand": self.mostly(
                self.pick("Été", "ﬁ", "😀", "b")
                + str(product_id if product_id > 9 else ""),
                None,
            ),
            "category": self.mostly(self.choice(_CATEGORIES), None, "unknown"),
            "unit_cost": self.pick(
                Decimal("1.50"), Decimal("4.00"), Decimal("4.00"), None
            ),
            "launched_on": self.mostly(self.week().date() - timedelta(days=400), None),
        }

    def price_change(self, change_id: int) -> dict:
        return {
            "change_id": change_id,
            "product_id": self.skewed(8),
            "valid_from": self.near(self.week() - timedelta(days=self.pick(0, 30))),
            "list_price": self.mostly(self.money(), None),
        }

    def promotion(self, promo_id: int) -> dict:
        start = self.week().date()
        end = start + timedelta(days=self.pick(-1, 0, 6, 7, 30, 90))
        return {
            "promo_id": promo_id,
            "title": f"promotion {promo_id}",
            "category": self.pick(
                *_CATEGORIES, *_CATEGORIES, "unknown", "watches", None
            ),
            "start_date": start,
            "end_date": {0: None, 1: date.max}.get(promo_id, end),
            "discount_bp": self.mostly(self.pick(1000, 2500), None),
            "coupon_code": (
                "open"
                if promo_id == 0
                else self.pick(None, " ", "ten", " TEN", "осень")
            ),
        }

    def customer(self, customer_id: int) -> dict:
        email = f"buyer{self.randrange(300)}@mail.example"
        return {
            "customer_id": customer_id,
            "signed_up_at": self.week(),
            "email": self.pick(email, email, f" {email.upper()} ", "", " ", None),
            "segment": self.pick("personal", "student", "", None),
            "country": self.pick("KR", "RU", None),
            "tier": self.choice(_TIERS),
            "opted_in": self.pick(True, True, False, None),
        }

    def update(self, update_id: int) -> dict:
        customer_id = self.skewed(_CUSTOMERS + 5)
        return {
            "update_id": update_id,
            "customer_id": customer_id,
            "changed_at": self.near(self.week()),
            "received_at": self.week(),
            "closed": customer_id > 0 and self.random() < 0.08,
            "tier": self.choice(_TIERS),
            "country": self.pick("DE", "JP", None, None),
            "opted_in": self.pick(True, False, None),
        }

    def send(self, send_id: int) -> dict:
        return {
            "send_id": send_id,
            "campaign": (
                "alone"
                if send_id == 1
                else self.pick("spring", "Spring", "fall", "winter")
            ),
            "customer_id": self.skewed(_CUSTOMERS + 5),
            "sent_at": self.week(),
            "treated": self.random() < 0.7,
            "offer_bp": self.mostly(1000, None),
        }

    def order(self, order_id: int) -> dict:
        ordered_at = self.near(self.week() + timedelta(days=self.pick(0, 0, 1, 2)))
        if (ordered_at.year, ordered_at.month) == (2023, 6):
            ordered_at += timedelta(days=35)
        return {
            "order_id": order_id,
            "customer_id": self.mostly(
                self.skewed(self.pick(30, 2 * _CUSTOMERS)), None
            ),
            "ordered_at": self.mostly(ordered_at, None),
            "coupon_code": self.pick(
                None, None, "", "Ten ", "ОСЕНЬ", "open", "welcome"
            ),
            "loaded_at": self.week(),
        }

    def lines(self) -> list[dict]:
        order_items = [(self.randrange(_ORDERS), self.skewed(12)) for _ in range(2600)]
        order_items += [
            (order_id, product_id)
            for order_id in (1, 2)
            for product_id in range(110 * order_id)
        ]
        order_items += [
            (order_id, product_id)
            for order_id in range(10, 25)
            for product_id in range(20, 26)
        ]
        discounts = [
            None,
            *map(Decimal, ("0", "0.0001", "0.025", "0.05", "0.1", "0.1", "1")),
        ]
        return [
            {
                "line_id": line_id,
                "order_id": order_id,
                "product_id": self.mostly(product_id, None),
                "quantity": self.mostly(self.randint(1, 4), None, 0, -1),
                "gross_amount": self.mostly(self.money(), None, Decimal("-1")),
                "discount": self.mostly(
                    self.choice(discounts), Decimal("-0.05"), Decimal("15")
                ),
                "returned": self.pick(False, False, False, True, None),
                "loaded_at": self.week(),
            }
            for line_id, (order_id, product_id) in enumerate(order_items)
        ]

    def events(self) -> list[dict]:
        gap_minutes = (0, 0, 1, 1, 10, 29, 30, 30, 60, 120, 1440)
        rows = []
        for _ in range(350):
            user_id = self.skewed(60)
            day_offset = self.pick(*range(12), *range(21, 30))
            event_time = _LOG_START + timedelta(
                days=day_offset, minutes=30 * self.randrange(8)
            )
            for _ in range(self.randint(1, 14)):
                rows.append(self.event(user_id, self.near(event_time)))
                event_time += timedelta(minutes=self.choice(gap_minutes))
        for n in range(260):
            bot_event = self.event(
                70, _LOG_START + timedelta(minutes=28, seconds=n * 0.75)
            )
            rows.append(bot_event | {"event_type": "view", "product_id": n})
        return rows

    def event(self, user_id: int, event_time: datetime) -> dict:
        event_types = (
            "view",
            " View ",
            "click",
            "search",
            "cart",
            "CART",
            "checkout",
            "purchase",
        )
        search_terms = ("gold ring", " GOLD   ring ", "КРЕМ", "крем", "a\tb", " ", None)
        query_strings = (
            "",
            "?utm_source=Ads",
            "?a=1&utm_source=mail&utm_source=app",
            "?old_utm_source=print#utm_source=x",
            "#part?utm_source=hidden",
            "?utm_source=&utm_source=second",
            "?next=?utm_source=inner&utm_source=a%20b=c",
        )
        delay = timedelta(hours=self.pick(0, 0, 0, 0, 5, 20, 24, 24, 72, -30))
        return {
            "event_id": self.mostly(self.randrange(30_000), None),
            "user_id": self.mostly(user_id, None),
            "ts": self.mostly(event_time, None),
            "received_at": self.near(event_time + delay),
            "event_type": self.mostly(
                self.pick(*event_types, "remove_from_cart"), None, "", "ping"
            ),
            "product_id": self.mostly(self.skewed(self.pick(3, 16)), None),
            "amount": self.mostly(self.money(), None, Decimal("-3.50")),
            "customer_id": self.pick(
                None, user_id + self.randrange(30 if user_id == 0 else 2) * 3
            ),
            "order_id": self.mostly(self.randrange(_ORDERS), None),
            "search_term": self.choice(search_terms),
            "landing_url": self.pick(
                None, None, "https://shop.example/" + self.choice(query_strings)
            ),
            "device": self.pick(
                {"kind": "phone"}, {"kind": "desktop"}, {"lang": "ko"}, None
            ),
        }

    def export_line(self, line_id: int) -> dict:
        utc_offset = self.pick("Z", "+09:00", "-03:30")
        fields = [
            self.mostly(
                f"2024-03-10T02:30:00{utc_offset}",
                "2024-02-30T00:00:00Z",
                "2024-03-10",
                "",
            ),
            self.mostly(self.pick("view", " CART "), ""),
            self.pick("S1", ""),
            self.pick("Бренд", '"a, b"', '"say ""hi"""', '" "', ""),
            self.mostly(
                self.pick("7", "7.5", "19.99", ""), "-1", '"9,19"', "n/a", "1.234"
            ),
            self.mostly("v1", "", '"open', "v1,retry"),
        ]
        return {
            "export_line_id": line_id,
            "file_name": f"{line_id // 50}.csv",
            "raw_line": self.mostly(
                ",".join(fields), "", "event_time,event_type", "a,b"
            ),
        }

    def message(self, message_id: int) -> dict:
        order_id = self.skewed(40)
        ordered_at = f"{2023 + order_id % 2}-03-10T02:30:00Z"
        lines = [
            {
                "sku": self.mostly("S1", "", 7, None),
                "quantity": self.mostly(2, 0, "2", 1.5),
                "net_cents": self.mostly(self.randrange(3) * 500, -1, None),
            }
            for _ in range(self.randrange(4))
        ]
        document = {
            "market": self.mostly(self.pick("north", "North"), "", 5),
            "order_ref": f"R{order_id}",
            "revision": self.mostly(self.randint(1, 4), 0, "3"),
            "status": self.mostly(self.pick("paid", "shipped", "cancelled"), "PAID"),
            "ordered_at": self.mostly(ordered_at, "2024-13-01T00:00:00Z"),
            "lines": self.mostly(lines, None, "[]", {}, [3]),
            "gift": {"note": "선물 🎁"},
        }
        payload = json.dumps(document, ensure_ascii=False)
        return {
            "message_id": message_id,
            "received_at": self.week(),
            "payload": self.mostly(
                payload, None, payload[:-1], payload + "}", f"[{payload}]"
            ),
        }
