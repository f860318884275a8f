"""Odometer falls, sale outcomes and monthly supply. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from vinyard.operators.market import listed_spans, monthly_supply
from vinyard.operators.vehicle_history import daily_offers, largest_falls, odometer_readings, sale_outcomes
from vinyard.plans import market

TITLES = "vin string, mvr_purchase_date date, mvr_mileage double"
SALES = "mvr_state string, vin string, mvr_purchase_date date, mvr_price double"
JOBS = [(market.odometer_audit, market.ODOMETER_AUDIT_SQL), (market.sale_outcomes, market.SALE_OUTCOMES_SQL),
        (market.market_supply_by_month, market.MARKET_SUPPLY_BY_MONTH_SQL)]


def _second(day: dt.date, hour: int = 12) -> str:
    return str(int(dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc).timestamp()))


def _day(n: int) -> dt.date:
    return dt.date(2020, 1, n)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, odd_dir, folder, job, sql):
    tables = odd_dir if folder == "odd" else f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, tables), tables, sql) > 0


def test_largest_fall_over_listings_and_titles(spark):
    feed = spark.createDataFrame(
        [("a", _second(_day(n)), miles, unit) for n, miles, unit in
         [(1, 500, "MILES"), (2, 900, None), (4, 700, "MILES"), (4, 700, "MILES"), (6, 1, "KILOMETERS"), (7, 0, None), (8, None, None)]]
        + [("b", _second(_day(1), 1), 900, None), ("b", _second(_day(1), 2), 100, None), (None, _second(_day(1)), 5, None), ("a", "0", 1, None)],
        "vin string, status_date string, miles int, miles_indicator string")
    titles = spark.createDataFrame([("a", _day(3), 950.0), ("a", _day(5), 400.0), ("a", None, 1.0), ("a", _day(9), float("nan"))], TITLES)
    found = largest_falls(odometer_readings(feed, titles)).collect()
    assert [tuple(r) for r in found] == [("a", 5, 550.0, _day(3), 950.0, _day(5), 400.0)]


def test_equal_falls_take_the_first_end_and_the_last_start(spark):
    rows = [("a", _day(n), float(m)) for n, m in [(1, 90), (2, 90), (3, 50), (4, 50), (5, 90), (6, 50)]]
    found = largest_falls(spark.createDataFrame(rows, "vin string, day date, miles double")).first()
    assert (found["from_day"], found["to_day"], found["readings"]) == (_day(2), _day(3), 6)


def test_asking_prices_before_a_sale(spark):
    offers = [(_day(1), 9000, "x", None), (_day(2), 8000, "y", "USD"), (_day(3), 8500, None, "USD"), (_day(3), 8600, "x", "USD"),
              (_day(3), 20, "z", "CAD"), (_day(3), 5, "z", None), (_day(9), 100, "z", None), (dt.date(2018, 12, 1), 700, "z", None)]
    feed = spark.createDataFrame([("v", _second(d), p, dealer, money) for d, p, dealer, money in offers * 2],
                                 "vin string, status_date string, price int, dealer_id string, currency_indicator string")
    sales = spark.createDataFrame([("TX", "v", _day(5), 8200.0), ("OH", "v", None, 8200.0), ("TN", "v", _day(5), 1.0), ("TX", "w", _day(5), 90.0)], SALES)
    assert [tuple(r) for r in sale_outcomes(daily_offers(feed), sales).collect()] == [
        ("TX", "v", _day(5), 8200.0, 9000, 8000, 8500, 4, 2, 300.0)]


def test_stock_balances_over_quiet_months(spark):
    month = lambda m: dt.date(2020, m, 1)
    listed = [("a", dt.date(2020, 1, 31)), ("a", dt.date(2020, 5, 1)), ("b", dt.date(2020, 3, 2)), ("c", dt.date(2020, 8, 9)), ("d", dt.date(2016, 1, 1))]
    feed = spark.createDataFrame([("TX", "Kia", v, _second(d)) for v, d in listed * 2], "state string, make string, vin string, status_date string")
    sales = spark.createDataFrame([("TX", "a", dt.date(2020, 6, 3), 1.0), ("TX", "b", dt.date(2020, 3, 1), 1.0), ("OH", "c", dt.date(2020, 9, 1), 1.0)], SALES)
    found = {tuple(r)[2:] for r in monthly_supply(listed_spans(feed), sales).collect()}
    assert found == {(month(1), 1, 1, 0, 0, None), (month(2), 1, 0, 0, 0, None), (month(3), 2, 1, 1, 0, None), (month(4), 1, 0, 0, 0, None),
                     (month(5), 1, 0, 1, 0, None), (month(6), 0, 0, 0, 1, 0.0), (month(8), 1, 1, 1, 0, None)}
