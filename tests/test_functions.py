from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shoplens.functions import dates, parsing, text
from shoplens.functions.dates import Period


def evaluate(make, kind, column_fn, inputs):
    df = make.of(f"value {kind}", [(value,) for value in inputs])
    return {
        row[0]: row[1]
        for row in df.select("value", column_fn(F.col("value"))).collect()
    }


def test_marketing_channel(make):
    cases = {
        "https://shop.example/?utm_source=Mail": "mail",
        "https://shop.example/?a=b c&utm_source=x%20y&utm_source=z": "x%20y",
        "https://shop.example/?old_utm_source=print": "direct",
        "https://shop.example/?utm_source=&utm_source=second": "direct",
        "https://shop.example/#top?utm_source=hidden": "direct",
        "https://shop.example/&utm_source=path": "direct",
        "?utm_source=ads#reviews": "ads",
        "": "direct",
    }
    assert evaluate(make, "string", text.marketing_channel, cases) == cases


def test_search_key(make):
    cases = {
        "  Gold   RING ": "gold ring",
        "КРЕМ": "крем",
        "Été\tx": "été\tx",
        "  ": None,
    }
    assert evaluate(make, "string", text.search_key, cases) == cases


def test_parse_utc_timestamp_accepts_only_valid_iso_timestamps(make):
    cases = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-01T02:00:00+09:00": datetime(2024, 2, 29, 17),
        "2024-12-31T23:50:00-00:30": datetime(2025, 1, 1, 0, 20),
        "2023-02-29T00:00:00Z": None,
        "2024-03-10T24:00:00Z": None,
        "2024-03-10T02:30:00+24:00": None,
        "2024-03-10T02:30:00": None,
        "2024-03-10 02:30:00Z": None,
        "2024-03-10T02:30:00Z\n": None,
    }
    assert (
        evaluate(make, "string", lambda c: parsing.parse_utc_timestamp(c, True), cases)
        == cases
    )


def test_price_in_cents(make):
    cases = {"7": 700, "7.5": 750, "9999999999.99": 999999999999}
    cases |= dict.fromkeys(["7.", ".5", "-1", "1,5", "1.234", "1e2", "12345678901"])
    assert evaluate(make, "string", parsing.price_in_cents, cases) == cases


def test_month_is_complete_on_its_last_day(make):
    cases = {date(2024, 2, 28): date(2024, 1, 1), date(2024, 2, 29): date(2024, 2, 1)}
    assert evaluate(make, "date", dates.last_complete_month, cases) == cases


def test_timestamps_in_dst_gaps_and_overlaps_are_not_shifted(make):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 1, 1),
    ]
    expected_hours = {ts: ts.replace(minute=0, microsecond=0) for ts in timestamps}
    assert evaluate(make, "timestamp_ntz", dates.hour_of, timestamps) == expected_hours
    round_tripped = evaluate(
        make,
        "timestamp_ntz",
        lambda c: dates.to_timestamp_ntz(dates.to_zoned_timestamp(c)),
        timestamps,
    )
    assert list(round_tripped.values()) == timestamps


def test_time_bucket_rejects_fractional_seconds():
    with pytest.raises(ValueError, match="positive number of seconds"):
        dates.time_bucket("ts", timedelta(milliseconds=1500))


def test_period_parse():
    assert Period.parse("2024") == Period(date(2024, 1, 1), date(2024, 12, 31))
    assert Period.parse("2024-02-01..2024-02-03") == Period(
        date(2024, 2, 1), date(2024, 2, 3)
    )
    with pytest.raises(ValueError, match="ends before it starts"):
        Period.parse("2024-02-03..2024-02-01")
