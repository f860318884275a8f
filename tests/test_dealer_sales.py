"""Sales credited to dealers, and what decided the attributions. All rows are made up."""

from __future__ import annotations

import datetime as dt

from vinyard.operators.dealers import attribution_summary, sales_by_dealer
from vinyard.plans.dealers import attribute_dealers, dealer_attribution_summary, dealer_sales_report


def test_first_sale_after_the_first_listing_counts_once(spark):
    day = lambda n: dt.date(2020, 1, n)
    second = lambda n: str(int(dt.datetime(2020, 1, n, 23, 59, tzinfo=dt.timezone.utc).timestamp()))
    attributed = spark.createDataFrame([(v, d, 0) for v, d in [("a", "x"), ("b", "x"), ("c", "x"), ("d", "y"), ("e", "x")]],
                                       "vin string, dealer_id string, rule int")
    feed = spark.createDataFrame([("a", second(5)), ("a", second(9)), ("b", second(5)), ("c", "0"), ("d", second(5)), ("e", second(5))],
                                 "vin string, status_date string")
    registered = spark.createDataFrame([
        ("a", day(4), 1.0, "TX"), ("a", day(7), 500.0, "TX"), ("a", day(7), 400.0, "OH"), ("a", day(20), 9.0, "TN"),  # resold later
        ("b", day(5), None, "TX"), ("c", day(9), 70.0, "TX"), ("d", day(1), 80.0, "TX"), ("e", day(15), 1000.0, "TX"), ("z", day(9), 1.0, "TX"),
    ], "vin string, mvr_purchase_date date, mvr_price double, mvr_state string")
    got = {r["dealer_id"]: tuple(r)[1:] for r in sales_by_dealer(attributed, feed, registered).collect()}
    # Dealer x: a for 400 after 2 days, b without a price on the day, e for 1000 after 10 days; c has no listing time.
    assert got == {"x": (4, 3, 700.0, 2.0), "y": (1, 0, None, None)}


def test_summary_takes_the_smallest_of_tied_rules(spark):
    rows = [("x", r) for r in (0, 3, 3, 0, 7)] + [("y", 7)]
    found = attribution_summary(spark.createDataFrame(rows, "dealer_id string, rule int"))
    assert {tuple(r) for r in found.collect()} == {("x", 5, 0, 2), ("y", 1, 7, 1)}


def test_reports_cover_every_attributed_vehicle(spark, odd_dir):
    vehicles = attribute_dealers(spark, odd_dir).count()
    for report in (dealer_sales_report, dealer_attribution_summary):
        assert sum(r["vehicles"] for r in report(spark, odd_dir).collect()) == vehicles
