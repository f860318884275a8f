"""Shards: near-equal sizes, gapless slots, all rows kept."""

from collections import defaultdict

from pyspark.sql import functions as F

from vinyard.llm.sharding import assign_shards
from vinyard.sources.tables import StageStore


def _check(rows, shards):
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(0 <= s < shards for s in sizes)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    return sizes


def test_shards_are_near_equal_when_sizes_are_skewed_and_ranges_overfull(spark):
    rows = spark.range(5000).select(
        F.xxhash64("id").alias("key"), F.when(F.col("id") % 500 == 0, 4000).otherwise(8 + F.col("id") % 50).cast("long").alias("size"))
    got = assign_shards(rows, StageStore(spark), shards=7, rows_per_range=50).collect()
    sizes = _check(got, 7)
    assert len(got) == 5000 and len(sizes) == 7
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 4000


def test_equal_keys_are_split_and_every_copy_is_kept(spark):
    rows = spark.range(300).select(F.lit(5).cast("long").alias("key"), F.lit(10).cast("long").alias("size"))
    got = assign_shards(rows, StageStore(spark), shards=3).collect()
    assert len(got) == 300 and set(_check(got, 3).values()) == {1000}


def test_empty_and_single_row(spark):
    none = spark.createDataFrame([], "key long, size long")
    assert assign_shards(none, StageStore(spark)).count() == 0
    one = spark.createDataFrame([(42, 8)], "key long, size long")
    assert [r["slot"] for r in assign_shards(one, StageStore(spark)).collect()] == [0]
