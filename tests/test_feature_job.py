"""Feature stages end to end on the odd-rows tables, with the group minimum
lowered so cleaned sales exist: split sizes, encodings fitted on training
rows only, and fills that keep observed values."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vinyard import presets as P
from vinyard.plans.pipeline import SalesPipeline


@pytest.fixture(scope="module")
def pipeline(spark, odd_dir):
    return SalesPipeline(spark, odd_dir, min_group_rows=3)


def test_split_sizes_per_stratum(pipeline):
    rows = pipeline.split_sales().select("make_model_trim_encode", "split").collect()
    per = defaultdict(Counter)
    for r in rows:
        per[r["make_model_trim_encode"]][r["split"]] += 1
    assert rows
    for counts in per.values():
        n = sum(counts.values())
        held = math.ceil(3 * n / 10)
        test = math.ceil(33 * held / 100)
        assert (counts["train"], counts["validate"], counts["test"]) == (n - held, held - test, test)


def test_target_encoding_uses_training_rows_only(pipeline):
    split = pipeline.split_sales().select("make_model_encode", "mvr_price", "split").collect()
    train = [r for r in split if r["split"] == "train"]
    prior = sum(r["mvr_price"] for r in train) / len(train)
    groups = defaultdict(list)
    for r in train:
        groups[r["make_model_encode"]].append(r["mvr_price"])

    def encoded(key):
        if key not in groups:
            return prior
        n, m = len(groups[key]), sum(groups[key]) / len(groups[key])
        w = 1 / (1 + math.exp(-(n - P.TARGET_ENCODING_K) / P.TARGET_ENCODING_F))
        return w * m + (1 - w) * prior

    ready = pipeline.split_sales().select("make_model_encode").collect()
    model = pipeline.model_ready().select("make_model_encode").collect()
    got = sorted(r["make_model_encode"] for r in model)
    want = sorted(encoded(r["make_model_encode"]) for r in ready)
    assert got == pytest.approx(want)


def test_imputation_fills_gaps_and_keeps_observed_values(pipeline):
    cols = P.MODE_FILL_COLUMNS + P.MEDIAN_FILL_COLUMNS + P.ZIP_FEATURES
    imputed = pipeline.imputed()
    nulls = imputed.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in cols]).first().asDict()
    assert all(v == 0 for v in nulls.values()), nulls
    before = pipeline.model_ready().where(F.col("zip").isNotNull())
    for c in P.MODE_FILL_COLUMNS + ["doors", "cylinders"]:
        seen = Counter(r[0] for r in before.select(c).collect() if r[0] is not None)
        after = Counter(r[0] for r in imputed.select(c).collect())
        assert all(after[v] >= k for v, k in seen.items()), c


def test_imputed_profile_shows_no_gaps_in_filled_columns(pipeline):
    from vinyard.operators import aggregates as A
    imputed = pipeline.imputed()
    profile = {r["column_name"]: r["fraction"] for r in
               A.missing_profile(imputed.where(F.col("split") == "train").drop("split"), only_missing=False).collect()}
    for c in P.MODE_FILL_COLUMNS + P.MEDIAN_FILL_COLUMNS + P.ZIP_FEATURES:
        assert profile[c] == 0.0
