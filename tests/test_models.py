"""Model operators on made-up sales with a planted price signal, checked
against NumPy brute force where an exact answer exists."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from vinyard.operators import models as M
from vinyard.operators.boxcox import box_cox, fit_box_cox, inverse_box_cox
from vinyard.operators.sampling import exact_sample


@pytest.fixture(scope="module")
def sales(spark):
    # Made-up sales: price falls with mileage and age, rises with a brand.
    rng = np.random.default_rng(5)
    n = 3000
    miles = rng.uniform(1000, 150000, n)
    age = rng.uniform(1, 200, n)
    brand = rng.choice(["a", "b", "c"], n)
    lift = np.select([brand == "a", brand == "b"], [4000.0, 1000.0], 0.0)
    price = 30000 - 0.08 * miles - 40 * age + lift + rng.normal(0, 800, n)
    rows = [(float(m), float(a), str(b), float(p), i % 10) for i, (m, a, b, p) in enumerate(zip(miles, age, brand, price))]
    return spark.createDataFrame(rows, "miles double, age double, brand string, price double, fold int")


def test_box_cox_matches_numpy_grid(spark, sales):
    y = np.array([r[0] for r in sales.select("price").collect()])
    fit = fit_box_cox(sales, "price")
    ly = np.log(y)

    def loglik(lam):
        z = ly if abs(lam) < 1e-12 else np.expm1(lam * ly) / lam
        return (lam - 1) * ly.sum() - len(y) / 2 * math.log(z.var())

    grid = np.linspace(-3, 3, 60001)
    best = grid[np.argmax([loglik(v) for v in grid])]
    assert abs(fit.lam - best) < 2e-4
    assert fit.rows == len(y)


def test_box_cox_round_trip(spark):
    df = spark.createDataFrame([(1.0,), (250.5,), (31000.0,)], "y double")
    for lam in (0.0, 0.43, -0.7, 1.0):
        z = box_cox(F.col("y"), lam)
        back = [r[0] for r in df.select(inverse_box_cox(z, lam)).collect()]
        assert back == pytest.approx([1.0, 250.5, 31000.0], rel=1e-9)


def test_quantile_boost_orders_quantiles(spark, sales):
    prep = M.fit_feature_prep(sales, ["miles", "age"], ["brand"])
    data = prep.transform(M.categorical_text(sales, ["brand"])).select("_x", "price").cache()
    shares = {}
    for alpha in (0.3, 0.7):
        model = M.fit_quantile_boost(data, "price", alpha, rounds=15, depth=3, learning_rate=0.3)
        scored = model.predict(data, "q")
        shares[alpha] = scored.agg(F.avg((F.col("price") <= F.col("q")).cast("double"))).first()[0]
    assert shares[0.3] == pytest.approx(0.3, abs=0.08)
    assert shares[0.7] == pytest.approx(0.7, abs=0.08)


def test_exact_sample_size(spark):
    df = spark.range(0, 12345).withColumnRenamed("id", "v")
    sample = exact_sample(df, 0.001, seed=3)
    rows = [r[0] for r in sample.collect()]
    assert len(rows) == 12 and len(set(rows)) == 12


def test_linear_model_recovers_planted_coefficients(spark):
    # Made-up rows whose Box-Cox price is exactly linear in two features.
    rng = np.random.default_rng(2)
    lam = 0.5
    rows = []
    for _ in range(500):
        a, b = float(rng.uniform(0, 50)), float(rng.uniform(0, 20))
        z = 150.0 + 3.0 * a - 2.5 * b + float(rng.normal(0, 0.01))
        rows.append((a, b, (1 + lam * z) ** (1 / lam)))
    df = spark.createDataFrame(rows, "a double, b double, price double")
    model = M.fit_linear(df, ["a", "b"], "price", lam)
    coef = model.coefficients()
    assert coef["a"] == pytest.approx(3.0, rel=0.01)
    assert coef["b"] == pytest.approx(-2.5, rel=0.01)
    assert coef["intercept"] == pytest.approx(150.0, rel=0.01)


def test_boosted_model_reloads_and_scores_unseen_categories(spark, sales, tmp_path):
    model = M.fit_boosted(sales, ["miles", "age"], ["brand"], "price", None, 10, 3, 0.3)
    path = str(tmp_path / "boosted")
    model.save(path)
    again = M.BoostedPriceModel.load(path)
    probe = spark.createDataFrame([(50000.0, 20.0, "a"), (50000.0, 20.0, "never-seen"), (1000.0, 5.0, None)],
                                  "miles double, age double, brand string")
    first = [r["p"] for r in model.predict(probe, "p").collect()]
    second = [r["p"] for r in again.predict(probe, "p").collect()]
    assert first == second and len(first) == 3
    assert all(math.isfinite(v) for v in first)


def test_grid_search_scores_every_setting(spark, sales):
    grid = [(0.3, 5, 2, 0.0), (0.3, 10, 2, 0.0), (0.3, 10, 3, 1.0)]
    results = M.grid_search(sales.drop("fold"), ["miles", "age"], ["brand"], "price", grid, folds=3, parallelism=3)
    assert [r[:4] for r in results] == grid
    rmse = {r[:4]: r[4] for r in results}
    assert all(v is not None and v > 0 and math.isfinite(v) for v in rmse.values())
    assert rmse[(0.3, 10, 2, 0.0)] < rmse[(0.3, 5, 2, 0.0)]


def test_quantiles_grow_together(spark, sales):
    # A fit of three quantiles takes no more jobs than a fit of one.
    prep = M.fit_feature_prep(sales, ["miles", "age"], ["brand"])
    data = M.spread_rows(prep.transform(M.categorical_text(sales, ["brand"])).select("_x", "price"))
    data.count()
    sc, jobs, models = spark.sparkContext, {}, {}
    for alphas in ((0.5,), (0.3, 0.5, 0.7)):
        sc.setJobGroup(f"quantiles-{len(alphas)}", "")
        models[len(alphas)] = M.fit_quantile_boosts(data, "price", alphas, rounds=3, depth=2)
        jobs[len(alphas)] = len(sc.statusTracker().getJobIdsForGroup(f"quantiles-{len(alphas)}"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[3] <= jobs[1]
    assert models[3][1] == models[1][0]


def test_rows_of_one_file_are_fitted_by_every_core(spark, sales):
    spread = M.spread_rows(sales.coalesce(1))
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 2 * min(sizes)
    spread.unpersist()


def test_boosted_trees_of_one_file_grow_on_every_core(spark, sales, monkeypatch):
    seen = []
    fit = M.GBTRegressor.fit
    monkeypatch.setattr(M.GBTRegressor, "fit", lambda self, data: seen.append(data) or fit(self, data))
    M.fit_boosted(sales.coalesce(1), ["miles", "age"], ["brand"], "price", sales.limit(50), 2, 2, 0.2)
    assert seen[0].rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism > 1


def test_quantile_trees_take_missing_numbers_and_categories(spark):
    # Made-up sales: the price depends on the brand, and on whether the mileage is known.
    rows = [(None if i % 2 else float(i), "ac"[i % 4 // 2], 1000.0 * (i % 2) + 300.0 * (i % 4 // 2) + i / 1000) for i in range(400)]
    df = spark.createDataFrame(rows, "miles double, brand string, price double")
    prep = M.fit_feature_prep(df, ["miles"], ["brand"])
    data = prep.transform(M.categorical_text(df, ["brand"])).select("_x", "price")
    model = M.fit_quantile_boost(data, "price", 0.5, rounds=12, depth=2, learning_rate=1.0)
    assert model.predict(data, "q").where("abs(q - price) > 1").count() == 0
