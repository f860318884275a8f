"""Small operators against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from vinyard.functions import columns as C
from vinyard.operators import aggregates as A
from vinyard.operators import features as FE
from vinyard.operators import models as M
from vinyard.operators.joins import enrich_by_zip
from vinyard.operators.sampling import sample_rows


def test_column_values(spark):
    rows = spark.createDataFrame(
        [(["awd", "new"], ["new", "sunroof"], "Hybrid", "Ford", "F-150", dt.date(2021, 3, 9), None),
         (None, ["awd", "awd"], "Diesel", None, "Civic", None, 1), (None, None, None, "Kia", "Rio", dt.date(2020, 12, 31), 0)],
        "a array<string>, b array<string>, fuel string, make string, model string, day date, certified int")
    month, key = C.calendar_parts("day")
    got = rows.select(
        C.union_tags("a", "b"), C.consolidate("fuel", {"Hybrid": "Electric", "Plug-in": "Electric"}),
        C.composite_key("make", "model"), month, key, C.fill_constant("certified", 0)).collect()
    assert [tuple(r) for r in got] == [
        (["awd", "new", "sunroof"], "Electric", "Ford / F-150", 3, "2021-03", 0),
        (["awd"], "Diesel", None, None, None, 1),
        ([], None, "Kia / Rio", 12, "2020-12", 0)]


def test_zip_measures_join_by_value(spark):
    sales = spark.createDataFrame([(1, "75201"), (2, "75201"), (3, "99999"), (4, None)], "id int, zip5 string")
    zips = spark.createDataFrame([("75201", 51000.0), ("43004", 62000.0)], "zip string, income double")
    got = enrich_by_zip(sales, zips)
    assert got.columns == ["id", "zip5", "income"]
    assert sorted((r["id"], r["income"]) for r in got.collect()) == [(1, 51000.0), (2, 51000.0), (3, None), (4, None)]


def test_exact_quantiles_interpolate(spark):
    prices = spark.createDataFrame([(10.0,), (20.0,), (40.0,), (None,)], "price double")
    assert [tuple(r) for r in A.exact_quantiles(prices, "price", [0.0, 0.25, 0.5, 0.9]).collect()] == [
        (0.0, 10.0, 3), (0.25, 15.0, 3), (0.5, 20.0, 3), (0.9, pytest.approx(36.0), 3)]
    assert [tuple(r) for r in A.exact_quantiles(prices.where("price > 99"), "price", [0.5]).collect()] == [(0.5, None, 0)]


def test_tag_counts_by_list(spark):
    rows = spark.createDataFrame([(["awd", "awd"], ["awd", "new"]), (None, ["awd", None]), ([], None)],
                                 "hvf_standard array<string>, hvf_optional array<string>")
    assert sorted(map(tuple, A.tag_vocabulary(rows).collect())) == [("awd", 2, 1, 2), ("new", 1, 0, 1)]


def test_samples_have_the_exact_size(spark):
    rows = spark.range(1000).repartition(7)
    first, again = ({r["id"] for r in sample_rows(df, 25, seed=3).collect()} for df in (rows, rows.repartition(3)))
    assert len(first) == 25 and first == again
    assert {r["id"] for r in sample_rows(rows, 25, seed=4).collect()} != first
    assert sample_rows(spark.range(5), 25).count() == 5


def test_medians_come_from_the_finest_level_first(spark):
    train = spark.createDataFrame(
        [("a", "m", 1.0), ("a", "m", 3.0), ("a", "m", None), ("b", "m", None), (None, "m", 9.0)], "trim string, make string, x double")
    model = FE.fit_median_cascade(train, ["trim", "make"], ["x"])
    rows = spark.createDataFrame([("a", "m", None), ("b", "m", None), ("c", "z", None), ("b", "m", 7.0)], "trim string, make string, x double")
    # Trim a: the median of 1 and 3. Make m: that of 1, 3, the filled 2, and 9.
    assert sorted((r["trim"], r["x"]) for r in model.transform(rows).collect() if r["trim"] != "c") == [("a", 2.0), ("b", 2.5), ("b", 7.0)]
    assert model.transform(rows).where("trim = 'c'").first()["x"] is None


def test_boosted_trees_beat_the_line_where_price_bends(spark):
    """Price depends on the distance of x from 5, which no line can follow, and not on y."""
    rng = np.random.default_rng(2)
    x, y = rng.uniform(0, 10, (2, 1500))
    price = 5000 + 2000 * np.abs(x - 5) + rng.normal(0, 100, 1500)
    rows = spark.createDataFrame([tuple(map(float, r)) for r in zip(x, y, price)], "x double, y double, price double")
    train, test = rows.limit(1000).persist(), rows.offset(1000)

    def error(model) -> float:
        return model.predict(test).agg(F.sqrt(F.avg((F.col("price") - F.col("predicted")) ** 2))).first()[0]

    boosted = M.fit_boosted(train, ["y", "x"], [], "price", max_iter=15, depth=3, learning_rate=0.3)
    assert error(boosted) < 0.3 * error(M.fit_linear(train, ["y", "x"], "price", 1.0))
    ranked = M.feature_importance(boosted)
    assert [name for _, name, _ in ranked] == ["x", "y"] and ranked[0][2] > 90
    assert sum(share for _, _, share in ranked) == pytest.approx(100)
