"""Each cleaning rule drops the row that breaks it alone; missing operands and
boundary values behave as documented."""

from __future__ import annotations

import datetime as dt

import pytest

from vinyard.operators.cleaning import flag_cleaning_steps, funnel_report, make_similarity_table

SCHEMA = ("id string, mvr_price double, mvr_mileage double, miles int, mvr_odometer_brand string, mvr_purchase_date date, "
          "status_date string, year smallint, mvr_model_year int, make string, mvr_make string, body_type string, "
          "currency_indicator string, miles_indicator string, drivetrain string, mvr_salvage string, model string, trim string")
# A made-up sale that passes every rule: listed 2020-05-01, bought 2020-06-01.
GOOD = dict(mvr_price=20000.0, mvr_mileage=30000.0, miles=30000, mvr_odometer_brand="Actual",
            mvr_purchase_date=dt.date(2020, 6, 1), status_date="1588291200", year=2018, mvr_model_year=2018, make="Ford",
            mvr_make="FORD", body_type="SUV", currency_indicator="USD", miles_indicator="MILES", drivetrain="FWD",
            mvr_salvage="No", model="Escape", trim="SE")

# name -> (changed fields, the rule that drops the row, or None)
CASES = {
    "good": ({}, None),
    "no price": ({"mvr_price": None}, 1),
    "price below 10": ({"mvr_price": 9.99}, 2),
    "price of 10": ({"mvr_price": 10.0}, None),
    "no mileage": ({"mvr_mileage": None}, 3),
    "zero mileage": ({"mvr_mileage": 0.0}, 3),
    "odometer not actual": ({"mvr_odometer_brand": "Not Actual"}, 4),
    "no odometer brand": ({"mvr_odometer_brand": None}, 4),
    "no date": ({"mvr_purchase_date": None}, 5),
    "before 2018": ({"mvr_purchase_date": dt.date(2017, 12, 31)}, 6),
    "other model year": ({"year": 2017}, 7),
    "no model year": ({"year": None}, 7),
    "other make": ({"mvr_make": "BMW"}, 8),
    "no make on one side": ({"mvr_make": None}, 8),
    "alias of a make": ({"make": "Scion", "mvr_make": "TOYOTA"}, None),
    "mileage gap of 26001": ({"miles": 56001}, 9),
    "mileage gap of 26000": ({"miles": 56000}, None),
    "no listing mileage": ({"miles": None}, None),
    "listing mileage of 0": ({"miles": 0}, None),
    "366 days apart": ({"mvr_purchase_date": dt.date(2021, 5, 2)}, 10),
    "365 days apart": ({"mvr_purchase_date": dt.date(2021, 5, 1)}, None),
    "no listing time": ({"status_date": None}, None),
    "cargo van": ({"body_type": "Cargo Van"}, 11),
    "no body type": ({"body_type": None}, None),
    "20 years old": ({"year": 2001, "mvr_model_year": 2001, "mvr_purchase_date": dt.date(2020, 6, 2)}, 12),
    "not yet a month old": ({"year": 2021, "mvr_model_year": 2021}, 13),
    "Canadian dollars": ({"currency_indicator": "CAD"}, 14),
    "no currency": ({"currency_indicator": None}, None),
    "kilometres": ({"miles_indicator": "KILOMETERS"}, 15),
    "no mileage unit": ({"miles_indicator": None}, None),
    "no drivetrain": ({"drivetrain": None}, 17),
    "salvage": ({"mvr_salvage": "Yes"}, 18),
    "no salvage mark": ({"mvr_salvage": None}, None),
    "no trim": ({"trim": None}, 19),
    "rare trim": ({"trim": "Titanium"}, 20),
    "price of 100000": ({"mvr_price": 100000.0}, None),
    "price above 100000": ({"mvr_price": 100000.5}, 21),
}


def _flagged(spark, changes, **options):
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    rows = [tuple({"id": name, **GOOD, **change}[c] for c in names) for name, change in changes.items()]
    linked = spark.createDataFrame(rows, SCHEMA)
    return flag_cleaning_steps(linked, make_similarity_table(linked), **options)


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_each_rule_drops_the_row_that_breaks_it(spark, zone):
    # A second sale of the aliased make keeps its group above the minimum.
    changes = {k: v[0] for k, v in CASES.items()} | {"alias again": CASES["alias of a make"][0]}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = _flagged(spark, changes, min_group_rows=2, mileage_trim=(0.0, 1.0)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    found = {r["id"]: r["failed_step"] for r in rows}
    assert {k: found[k] for k in CASES} == {k: v[1] for k, v in CASES.items()}


def test_mileage_trim_and_funnel(spark):
    changes = {str(i): {"mvr_mileage": 1000.0 * i, "miles": None} for i in range(1, 22)}
    flagged = _flagged(spark, changes, min_group_rows=2)
    # Interpolated 5th and 95th percentiles of 1000 .. 21000 are 2000 and 20000.
    assert {r["id"] for r in flagged.where("failed_step = 16").collect()} == {"1", "21"}
    steps = {r["step"]: (r["removed"], r["remaining"]) for r in funnel_report(flagged).collect()}
    assert steps[0] == (0, 21) and steps[16] == (2, 19) and steps[21] == (0, 19)
