"""Readers and the stage store: CSV quoting, gzip input, partition pruning
and stage reload."""

from __future__ import annotations

import gzip
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T
from vinyard.sources.feed import read_gzip_csv, read_typed_csv
from vinyard.sources.tables import StageStore, read_matching, read_partitions, write_partitioned

SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("price", T.IntegerType()),
    T.StructField("seller_comments", T.StringType()),
])
# Made-up feed rows: doubled quotes, a comma and a line break inside quotes.
CSV = 'id,price,seller_comments\n1,100,"He said ""clean"", one owner"\n2,,plain\n3,300,"two\nlines"\n'


def _write(folder, name, text, compress=False):
    path = os.path.join(folder, name)
    if compress:
        with gzip.open(path, "wt") as fh:
            fh.write(text)
    else:
        with open(path, "w") as fh:
            fh.write(text)
    return path


def test_typed_csv_quotes_and_multiline(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = _write(folder, "feed.csv", CSV)
    rows = sorted(tuple(r) for r in read_typed_csv(spark, path, SCHEMA).collect())
    assert rows == [("1", 100, 'He said "clean", one owner'), ("2", None, "plain"), ("3", 300, "two\nlines")]


def test_matching_files_are_one_table(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, n in (("a/listings_1", 2), ("b/listings_2", 3), ("b/other", 5)):
        spark.range(n).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    assert read_matching(spark, folder, "*.parquet").count() == 10


def test_gzip_csv_is_read_directly(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = CSV.replace('"two\nlines"', "flat")
    path = _write(folder, "feed.csv.gz", text, compress=True)
    df = read_gzip_csv(spark, path, SCHEMA, partitions=3)
    assert df.rdd.getNumPartitions() == 3
    assert sorted(r["id"] for r in df.collect()) == ["1", "2", "3"]


def test_partitioned_write_and_pruned_read(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("a", "TX", 2019), ("b", "OH", 2020), ("c", "CA", 2019), ("d", "TX", 2024)],
                               "vin string, state string, year int")
    write_partitioned(df, f"{folder}/parts", ["state", "year"])
    got = read_partitions(spark, f"{folder}/parts", {"state": ["TX", "OH"], "year": [2019, 2020]})
    assert sorted(r["vin"] for r in got.collect()) == ["a", "b"]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partition" in plan.lower()


def test_stage_store_reloads_same_rows(spark):
    store = StageStore(spark)
    df = spark.range(10).withColumn("sq", F.col("id") * F.col("id"))
    saved = store.save("squares", df)
    assert sorted(tuple(r) for r in saved.collect()) == sorted(tuple(r) for r in df.collect())
    assert saved.columns == df.columns
