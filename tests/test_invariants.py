"""Properties that must hold for any input: dedup laws, independence from
partitioning, complete and disjoint splits, fills that keep observed values."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vinyard.functions import columns as C
from vinyard.operators import features as FE
from vinyard.operators.dedupe import latest_with_ties
from vinyard.operators.sampling import split_sizes, stratified_split

# Made-up listing observations: (state, vin, status seconds as text, year).
ROW = st.tuples(
    st.sampled_from(["TX", "OH", "TN"]),
    st.sampled_from(["V1", "V2", "v1", "V3 "]),
    st.integers(min_value=1_500_000_000, max_value=1_500_000_006).map(str),
    st.sampled_from([2019, 2020]),
)
SCHEMA = "state string, vin string, status_date string, status_date_year int"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _latest(df, keys):
    return latest_with_ties(df, keys, C.epoch_seconds("status_date"))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=st.lists(ROW, max_size=30))
def test_dedup_is_idempotent_and_two_pass_equals_one_pass(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = _latest(df, ["state", "vin"])
    assert _bag(_latest(once, ["state", "vin"])) == _bag(once)
    per_year = _latest(df, ["state", "vin", "status_date_year"])
    assert _bag(_latest(per_year, ["state", "vin"])) == _bag(once)


@SETTINGS
@given(rows=st.lists(ROW, max_size=30), parts=st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    assert _bag(_latest(df.repartition(parts), ["state", "vin"])) == _bag(_latest(df.coalesce(1), ["state", "vin"]))


@SETTINGS
@given(sizes=st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=4),
       slice_rows=st.integers(min_value=3, max_value=50))
def test_split_is_complete_disjoint_and_sized(spark, sizes, slice_rows):
    rows = [(f"s{g}", i) for g, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "stratum string, i int")
    out = stratified_split(df, "stratum", rows_per_task=slice_rows).collect()
    assert sorted((r["stratum"], r["i"]) for r in out) == sorted(rows)
    counts = Counter((r["stratum"], r["split"]) for r in out)
    for g, n in enumerate(sizes):
        held = -(-3 * n // 10)
        test = -(-33 * held // 100)
        assert counts[(f"s{g}", "test")] == test
        assert counts[(f"s{g}", "validate")] == held - test
        assert counts[(f"s{g}", "train")] == n - held
    got = spark.createDataFrame([(n,) for n in sizes], "n long").select(*split_sizes(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [(-(-3 * n // 10), -(-33 * -(-3 * n // 10) // 100)) for n in sizes]


@SETTINGS
@given(train=st.lists(st.tuples(st.sampled_from(["g", "h"]), st.sampled_from(["a", "b", None])), max_size=20),
       probe=st.lists(st.tuples(st.sampled_from(["g", "h", "x"]), st.sampled_from(["a", "z", None])), max_size=10))
def test_group_mode_fill_keeps_observed_values(spark, train, probe):
    model = FE.fit_group_mode(spark.createDataFrame(train, "grp string, color string"), F.col("grp"), "grp", ["color"])
    filled = model.transform(spark.createDataFrame(probe, "grp string, color string")).collect()
    assert Counter(r["grp"] for r in filled) == Counter(g for g, _ in probe)
    assert Counter(r["color"] for r in filled if r["color"] in ("a", "z")) >= Counter(c for _, c in probe if c)
    assert all(r["color"] is not None for r in filled)
