"""Asking-price periods: worked examples, laws and the reference SQL."""

from __future__ import annotations

import pytest
from vinyard.operators.listings import asking_prices, price_periods

SCHEMA = "vin string, dealer_id string, price int, status_date string"


def _periods(spark, rows):
    found = price_periods(asking_prices(spark.createDataFrame(rows, SCHEMA)))
    return sorted((r["vin"], r["period"], r["price"], r["from_time"], r["to_time"], r["change"]) for r in found.collect())


def test_runs_of_equal_prices(spark):
    rows = [("v", "d", p, t) for p, t in [(100, "9"), (100, "10"), (90, "200"), (100, "1000")]]
    want = [("v", 1, 100, 9, 10, None), ("v", 2, 90, 200, 200, -10), ("v", 3, 100, 1000, 1000, 10)]
    assert _periods(spark, rows) == want
    assert _periods(spark, rows[::-1] * 3) == want


def test_lowest_price_of_a_second_and_unusable_rows(spark):
    rows = [("v", "d", 80, "5"), ("v", "d", 70, "5"), ("v", "d", None, "6"), ("v", None, 1, "7"), (None, "d", 1, "7"),
            ("v", "d", 1, "0"), ("v", "d", 1, "x"), ("v", "d", 1, None), ("v", "d", 1, "253402300800"), ("v", "e", 70, "6")]
    assert _periods(spark, rows) == [("v", 1, 70, 5, 5, None), ("v", 1, 70, 6, 6, None)]
