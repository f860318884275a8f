"""The like-for-like price index against a plain least-squares fit. All sales are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from vinyard.operators.market import beside_published, price_index
from vinyard.plans.market import like_for_like_price_index

COLUMNS = "make string, model string, trim string, mvr_state string, mvr_purchase_date date, age_months int, mvr_mileage double, mvr_price double"


def _sales(n: int = 400) -> pd.DataFrame:
    pick = np.random.default_rng(5)
    month, age = pick.integers(1, 8, n), pick.integers(3, 90, n)
    return pd.DataFrame({
        "make": pick.choice(["Kia", "Ford"], n), "model": pick.choice(["x", "y", "z"], n), "trim": "t", "mvr_state": pick.choice(["TX", "OH"], n),
        "mvr_purchase_date": [dt.date(2021, int(m), int(d)) for m, d in zip(month, pick.integers(1, 28, n))],
        "age_months": age, "mvr_mileage": age * 900.0 + pick.normal(0, 4000, n),
        "mvr_price": np.exp(10 + month * 0.02 - age * 0.01 + pick.normal(0, 0.2, n))})


def _index(spark, sales: pd.DataFrame) -> dict[str, float | None]:
    rows = spark.createDataFrame(list(sales.itertuples(index=False, name=None)), COLUMNS)
    return {r["purchase_key"]: r["price_index"] for r in price_index(spark, rows).collect()}


def test_equals_a_fit_on_all_constants(spark):
    sales = _sales()
    key = pd.to_datetime(sales["mvr_purchase_date"]).dt.strftime("%Y-%m")
    marks = [pd.get_dummies(k).astype(float) for k in (key, sales["make"] + sales["model"], sales["mvr_state"])]
    design = np.column_stack([*marks, sales["age_months"] / 100, sales["mvr_mileage"] / 1e5])
    fit = np.linalg.lstsq(design, np.log(sales["mvr_price"]), rcond=None)[0]
    want = dict(zip(marks[0].columns, 100 * np.exp(fit[:marks[0].shape[1]] - fit[0])))
    assert _index(spark, sales) == pytest.approx(want, rel=1e-8)


def test_a_dearer_month_moves_only_itself(spark):
    sales = _sales()
    before = _index(spark, sales)
    sales.loc[[d.month == 4 for d in sales["mvr_purchase_date"]], "mvr_price"] *= 1.5
    sales["mvr_price"] *= 7
    assert _index(spark, sales) == pytest.approx({**before, "2021-04": 1.5 * before["2021-04"]}, rel=1e-8)


def test_months_without_a_common_model_stay_open(spark):
    alone = [("Kia", "x", "t", "TX", dt.date(2021, 1, d), 10 + d, 100.0 * d * d, 900.0 + d) for d in range(1, 6)]
    other = [("Ford", "y", "t", "TX", dt.date(2021, 2, d), 10 + d, 70.0 * d * d, 800.0 + d) for d in range(1, 6)]
    found = _index(spark, pd.DataFrame([*alone, *other, (None, "x", "t", "TX", dt.date(2021, 3, 1), 1, 1.0, 1.0)]))
    assert found == {"2021-01": 100.0, "2021-02": None}
    assert price_index(spark, spark.createDataFrame([], COLUMNS)).count() == 0


def test_published_series_starts_at_the_first_month(spark):
    index = spark.createDataFrame([("2021-01", 1, 100.0), ("2021-02", 1, 90.0), ("2021-03", 1, 80.0)], "purchase_key string, sales long, price_index double")
    econ = spark.createDataFrame([("s", dt.date(2021, 1, 1), 40.0), ("s", dt.date(2021, 1, 9), 60.0), ("s", dt.date(2021, 3, 1), 55.0), ("t", dt.date(2021, 2, 1), 9.0)],
                                 "series_id string, obs_date date, value double")
    found = {r["purchase_key"]: r["published_index"] for r in beside_published(index, econ, "s").collect()}
    assert found == {"2021-01": 100.0, "2021-02": None, "2021-03": pytest.approx(110.0)}


def test_covers_every_past_sale(spark, data_root):
    found = like_for_like_price_index(spark, f"{data_root}/sf0.001").collect()
    assert sum(r["sales"] for r in found) == spark.read.parquet(f"{data_root}/sf0.001/sales_history.parquet").count()
    assert all(60 < r["price_index"] < 200 for r in found)
