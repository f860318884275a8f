"""Values that once stopped a job or were lost on the way."""

from __future__ import annotations

import tempfile
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinyard.functions import columns as C
from vinyard.operators import aggregates as A
from vinyard.operators import listings as L
from vinyard.operators.features import fit_tag_indicators
from vinyard.operators.sampling import stratified_split
from vinyard.sources.tables import StageStore


def test_times_in_other_units_count_as_unreadable(spark):
    texts = ["1600000000", "1600000000000", "1600000000000000", "9" * 19, "9" * 30, "-5", "", None, "0"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", C.epoch_year("t").alias("year"), C.from_epoch("t").alias("at")).collect()
    assert [r["year"] for r in rows] == [2020, 1970, 1970, 1970, 1970, 1969, 1970, 1970, 1970]
    assert [r["at"] is None for r in rows] == [False, True, True, True, True, False, True, True, False]


def test_feature_json_edges(spark):
    item = '[{"type": "Standard", "description": "Sunroof"}]'
    cases = {"\n\t" + item + "\n": ["Sunroof"], item + " junk": [], "[]": [], "[1]": [], "[null]": [], "{}": [], "": [], item[:-1]: []}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select(
        "t", C.parse_feature_json("t")["standard"].alias("s"), C.json_object_list_ok("t").alias("ok")).collect()
    assert {r["t"]: r["s"] for r in rows} == cases
    assert {r["t"] for r in rows if r["ok"]} == {"\n\t" + item + "\n", "[]"}


def test_feature_json_is_checked_as_fast_as_it_is_parsed(spark):
    item = '{"type": "Standard", "description": "Sunroof"}'
    texts = spark.range(0, 40_000, 1, 4).select(F.concat(
        F.lit("["), F.repeat(F.lit(f"{item},\n"), 10), F.lit('{"type": "'), F.col("id"), F.lit('"}]')).alias("t")).persist()
    assert texts.where(C.json_object_list_ok("t")).count() == 40_000

    def seconds(column) -> float:
        start = time.perf_counter()
        texts.select(column).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - start

    parsed, checked = (min(seconds(c) for _ in range(3)) for c in (F.from_json("t", T.ArrayType(C.HVF_ITEM)), F.col("t").rlike(C.JSON_LIST_TEXT)))
    texts.unpersist()
    assert checked < parsed


def test_merged_lists(spark):
    cases = {("b|a", "a|c"): ["a", "b", "c"], ("", "b"): ["b"], ("b|", None): ["", "b"], ("", None): None, (None, None): None, ("", ""): None}
    rows = spark.createDataFrame(list(cases), "a string, b string").select("a", "b", C.merge_delimited("a", "b").alias("m")).collect()
    assert {(r["a"], r["b"]): r["m"] for r in rows} == cases


def test_empty_state_survives_the_partitioned_table(spark):
    rows = spark.createDataFrame([("A", "", 2020), ("B", None, 2020), ("C", "TX", 2021)], "vin string, state string, status_date_year int")
    stored = StageStore(spark).save("t", rows.withColumn(L.STATE_TEXT, F.col("state")), ["state", "status_date_year"])
    assert {(r["vin"], r["state"]) for r in L.original_states(stored).collect()} == {("A", ""), ("B", None), ("C", "TX")}


def test_missing_tags_are_no_tags(spark):
    rows = spark.createDataFrame([(["a", None],), ([None],), (None,)], "tags array<string>")
    model = fit_tag_indicators(rows, "tags")
    assert model.vocabulary == ["a"]
    assert [r["indicators"] for r in model.indicators(rows).collect()] == [[1], [0], [0]]


def test_split_does_not_depend_on_the_slices(spark):
    rows = spark.range(2000).select("id", (F.col("id") % 2).alias("k"))
    splits = [{r["id"]: r["split"] for r in stratified_split(rows, "k", rows_per_task=n).collect()} for n in (10, 300, 10_000)]
    assert splits[0] == splits[1] == splits[2]
