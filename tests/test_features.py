"""Fitted feature operators on made-up sales, checked against their rules
and against NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.feature import PCAModel
from pyspark.sql import functions as F

from vinyard.operators import features as FE
from vinyard.operators.components import leading_components
from vinyard.operators.sampling import stratified_split


def test_target_encoding_example(spark):
    rows = [("A", 100.0)] * 20 + [("B", 0.0)] * 20
    train = spark.createDataFrame(rows, "key string, price double")
    model = FE.fit_target_encoder(train, ["key"], "price")
    stats = {r["value"]: r for r in model.stats.collect()}
    assert stats["A"]["encoded"] == pytest.approx(75.0)
    assert stats["A"]["rows"] == 20 and stats["A"]["mean_price"] == 100.0
    scored = model.transform(spark.createDataFrame([("A",), ("C",)], "key string"), ["key"])
    assert sorted(r["key"] for r in scored.collect()) == pytest.approx([50.0, 75.0])


def test_target_encoding_weight(spark):
    rows = [("A", 10.0)] * 3 + [("A", 40.0)] * 2 + [("B", 5.0)] * 30
    train = spark.createDataFrame(rows, "key string, price double")
    prior = np.mean([r[1] for r in rows])
    w = 1 / (1 + math.exp(-(5 - 20) / 10))
    encoded = {r["value"]: r["encoded"] for r in FE.fit_target_encoder(train, ["key"], "price").stats.collect()}
    assert encoded["A"] == pytest.approx(w * 22.0 + (1 - w) * prior)


def test_group_mode_fill(spark):
    train = spark.createDataFrame([("g", "b"), ("g", "a"), ("g", None), ("h", None)], "grp string, color string")
    model = FE.fit_group_mode(train, F.col("grp"), "grp", ["color"])
    fills = {r["grp"]: r["fill_value"] for r in model.long().collect()}
    assert fills == {"g": "a", "h": "Unknown"}
    rows = spark.createDataFrame([("g", None), ("g", "z"), ("x", None)], "grp string, color string")
    assert sorted(tuple(r) for r in model.transform(rows).collect()) == [("g", "a"), ("g", "z"), ("x", "Unknown")]


def test_tag_indicators(spark):
    train = spark.createDataFrame([(["sunroof", "awd"],), (["awd", "awd"],), (None,)], "tags array<string>")
    model = FE.fit_tag_indicators(train, "tags")
    assert model.vocabulary == ["awd", "sunroof"]
    rows = spark.createDataFrame([(["sunroof", "sunroof", "new"],), (None,), ([],)], "tags array<string>")
    got = [r["indicators"] for r in model.indicators(rows).collect()]
    assert got == [[0, 1], [0, 0], [0, 0]]


@pytest.mark.parametrize("square_tags", [FE.SQUARE_TAGS, 0])
def test_tag_pca_matches_numpy(spark, square_tags):
    rng = np.random.default_rng(9)
    tags = [f"t{i}" for i in range(6)]
    probs = np.array([0.8, 0.5, 0.3, 0.2, 0.1, 0.6])
    lists = []
    for _ in range(400):
        chosen = [t for t, p in zip(tags, probs) if rng.random() < p]
        if chosen and rng.random() < 0.3:
            chosen.append(chosen[0])  # a repeat counts once
        lists.append((chosen,))
    df = spark.createDataFrame(lists, "tags array<string>")
    model = FE.fit_tag_pca(df, F.col("tags"), k=3, square_tags=square_tags)
    kept = [set(x[0]) for x in lists if x[0]]
    vocab = sorted(set().union(*kept))
    assert model.vocabulary == vocab
    x = np.array([[1.0 if t in s else 0.0 for t in vocab] for s in kept])
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    for j in range(3):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert model.loadings[j] == pytest.approx(v.tolist(), abs=1e-6)
        assert model.explained[j] == pytest.approx(vals[order[j]] / vals.sum(), abs=1e-9)
    scores = model.transform(df, "pc", components=3).select("pc0").collect()
    centred = (x - x.mean(axis=0)) @ np.array(model.loadings[0])
    got = [r["pc0"] for r, raw in zip(scores, lists) if raw[0]]
    assert got == pytest.approx(centred.tolist(), abs=1e-9)
    assert all(r["pc0"] == 0.0 for r, raw in zip(scores, lists) if not raw[0])


def test_components_by_products_match_eigenvalues():
    rng = np.random.default_rng(3)
    factors = rng.normal(size=(300, 300)) * np.linspace(1, 0.2, 300)
    matrix = factors @ factors.T
    values, vectors = leading_components(matrix.__matmul__, 300, 5)
    expected, directions = np.linalg.eigh(matrix)
    assert values == pytest.approx(expected[::-1][:5], rel=1e-9)
    assert np.abs((vectors * directions[:, ::-1][:, :5]).sum(0)) == pytest.approx(np.ones(5), abs=1e-9)


def test_tag_pca_of_many_tags(spark, tmp_path):
    """100,000 tags, each beside one of two common ones: the first component tells these apart."""
    rows = spark.range(200_000).selectExpr(
        "array(concat('t', id % 100000), IF(id % 3 = 0, 'left', 'right'), CAST(NULL AS string)) AS tags")
    model = FE.fit_tag_pca(rows, F.col("tags"), k=1)
    loadings = dict(zip(model.vocabulary, model.loadings[0]))
    assert len(loadings) == 100_002
    assert abs(loadings["left"]) == pytest.approx(0.5 ** 0.5, abs=1e-3) and loadings["left"] == pytest.approx(-loadings["right"], abs=1e-3)
    model.projection.write().save(str(tmp_path / "projection"))
    model.projection = PCAModel.load(str(tmp_path / "projection"))
    scores = [r["pc0"] for r in model.transform(rows.limit(6), "pc", components=1).collect()]
    assert max(scores) - min(scores) == pytest.approx(2 ** 0.5, abs=1e-2)


def test_stratified_split_sizes(spark):
    rows = [("big", i) for i in range(1000)] + [("small", i) for i in range(7)] + [("one", 0)]
    df = spark.createDataFrame(rows, "stratum string, i int")
    out = stratified_split(df, "stratum", seed=42, rows_per_task=150)
    counts = {(r["stratum"], r["split"]): r["n"] for r in out.groupBy("stratum", "split").agg(F.count("*").alias("n")).collect()}
    assert counts[("big", "train")] == 700 and counts[("big", "validate")] == 201 and counts[("big", "test")] == 99
    held = math.ceil(3 * 7 / 10)
    test = math.ceil(33 * held / 100)
    assert counts[("small", "test")] == test and counts[("small", "validate")] == held - test
    assert counts.get(("one", "test")) == 1
    again = {tuple(r) for r in stratified_split(df, "stratum", seed=42, rows_per_task=150).collect()}
    assert again == {tuple(r) for r in out.collect()}


def test_lagged_indices_do_not_carry_forward(spark):
    series = spark.createDataFrame(
        [("CUUR0000SETA02", dt.date(2021, 1, 15), 140.0), ("GASREGW", dt.date(2021, 1, 4), 2.0),
         ("GASREGW", dt.date(2021, 1, 11), 3.0), ("GASREGW", dt.date(2021, 1, 18), None)],
        "series_id string, obs_date date, value double")
    keys = spark.createDataFrame([("2021-02",), ("2021-03",)], "purchase_key string")
    got = {r["purchase_key"]: r for r in FE.lagged_indices(keys, series).collect()}
    assert got["2021-02"]["used_car_price_index"] == 140.0
    assert got["2021-02"]["gas_price_index"] == pytest.approx(2.5)
    assert got["2021-03"]["used_car_price_index"] is None and got["2021-03"]["gas_price_index"] is None


def test_derived_columns_follow_their_formulas(spark):
    from vinyard.functions import columns as C
    rows = [(1.0, 4, 20, 30, "75201-1234"), (150.0, 4, None, 30, "7520"), (5.0, 0, 10, 10, None), (10.5, 7, 31, 27, "")]
    df = spark.createDataFrame(rows, "m double, a int, city int, hwy int, zip string")
    got = df.select(C.rate_per_period("m", "a").alias("r"), C.weighted_blend(["city", "hwy"], [0.55, 0.45]).alias("mpg"),
                    C.zip_prefix("zip").alias("z")).collect()

    def rint(x):
        return float(round(x))

    assert got[0]["r"] == rint(10 * 1.0 / 4) / 10 == 0.2
    assert got[1]["r"] == rint(10 * 150.0 / 4) / 10
    assert got[2]["r"] is None
    assert got[3]["r"] == rint(10 * 10.5 / 7) / 10
    assert got[0]["mpg"] == pytest.approx(0.55 * 20 + 0.45 * 30) and got[1]["mpg"] is None
    assert [r["z"] for r in got] == ["75201", "7520", None, ""]
