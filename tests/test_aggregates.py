"""Report aggregates on made-up rows checked against plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from vinyard.operators import aggregates as A
from vinyard.operators.cleaning import funnel_report
from vinyard.operators.features import fit_global_median


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(1)
    values = rng.uniform(0, 1000, 500)
    states = rng.choice(["TX", "OH"], 500)
    df = spark.createDataFrame([(str(s), float(v)) for s, v in zip(states, values)] + [("TN", 5.0), ("TN", 5.0)],
                               "state string, price double")
    got = {(r["bin"]): r["rows"] for r in A.histogram(df.where("state = 'TX'"), "price", bins=10).collect()}
    tx = values[states == "TX"]
    counts, _ = np.histogram(tx, bins=10, range=(tx.min(), tx.max()))
    assert [got.get(i + 1, 0) for i in range(10)] == counts.tolist()
    by_state = A.histogram(df, "price", bins=10, by=["state"]).collect()
    assert sum(r["rows"] for r in by_state if r["state"] == "OH") == int((states == "OH").sum())
    assert [(r["bin"], r["rows"]) for r in by_state if r["state"] == "TN"] == [(1, 2)]


def test_funnel_report_counts(spark):
    steps = [None, None, 1, 1, 3, 21, None]
    flagged = spark.createDataFrame([(s,) for s in steps], "failed_step int")
    rows = [tuple(r) for r in funnel_report(flagged).collect()]
    assert rows[0] == (0, 0, 7)
    assert rows[1] == (1, 2, 5)
    assert rows[2] == (2, 0, 5)
    assert rows[3] == (3, 1, 4)
    assert rows[21] == (21, 1, 3)
    assert len(rows) == 22


def test_match_rates(spark):
    listing = spark.range(4)
    regs = spark.range(8)
    linked = spark.range(6)
    row = A.match_rates(listing, regs, linked).first()
    assert tuple(row) == (4, 8, 6, 1.5, 0.75)


def test_global_median_fill(spark):
    train = spark.createDataFrame([(1.0,), (3.0,), (10.0,), (None,)], "x double")
    model = fit_global_median(train, ["x"])
    assert model.values() == {"x": pytest.approx(3.0)}
    rows = [r[0] for r in model.transform(spark.createDataFrame([(None,), (7.0,)], "x double")).collect()]
    assert rows == [3.0, 7.0]


def test_box_summary_matches_numpy(spark):
    rng = np.random.default_rng(4)
    a = np.concatenate([rng.normal(50, 5, 200), [5.0, 120.0, 130.0]])
    b = rng.integers(1, 9, 203).astype(float)
    rows = [(float(x), float(y) if i % 7 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r["column_name"]: r for r in A.box_summary(df, ["a", "b"]).collect()}
    for name, values in (("a", a), ("b", np.array([y for _, y in rows if y is not None]))):
        q1, med, q3 = np.percentile(values, [25, 50, 75])
        iqr = q3 - q1
        lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        r = got[name]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert r["whisker_low"] == values[values >= lo].min() and r["whisker_high"] == values[values <= hi].max()
        assert r["outliers"] == int(((values < lo) | (values > hi)).sum()) and r["values"] == len(values)


def test_correlations_match_numpy_pairwise_complete(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(0, 1, 100)
    y = 2 * x + rng.normal(0, 0.5, 100)
    rows = [(float(p), float(q) if i % 5 else None, 3.0) for i, (p, q) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "price double, y double, const double")
    ranked = {r["column_name"]: r for r in A.target_correlations(df, "price", ["y", "const"]).collect()}
    keep = [i for i in range(100) if i % 5]
    assert ranked["y"]["r"] == pytest.approx(np.corrcoef(x[keep], y[keep])[0, 1])
    assert ranked["y"]["pairs"] == len(keep) and ranked["y"]["passes_screen"]
    assert ranked["const"]["r"] is None and not ranked["const"]["passes_screen"]
    matrix = {(r["column_a"], r["column_b"]): r for r in A.correlation_matrix(df, ["price", "y", "const"]).collect()}
    assert set(matrix) == {("y", "price"), ("const", "price"), ("const", "y")}
    assert matrix[("y", "price")]["r"] == pytest.approx(ranked["y"]["r"])
