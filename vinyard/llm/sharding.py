"""Shards of near-equal bytes, cut by sampled splitters.

Each row gets a hashed key. A sample of keys, drawn in proportion to row size,
gives quantile boundaries; rows are dealt to the ranges between them, and a
range that holds too many rows is cut further. Running sizes inside the ranges
then place every row on one line of bytes, and equal stretches of that line
are the shards. Only DataFrame functions run, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinyard.llm.corpus import corpus_table, keep
from vinyard.sources.tables import StageStore

SHARDS = 24
#: Ranges cut by the sample for each shard, and sampled keys for each range.
RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 200
#: Rows that one task orders; ranges with more are subdivided.
ROWS_PER_RANGE = 500_000


def text_bytes(text: str) -> Column:
    """UTF-8 bytes of a text (null: none) plus an 8-byte length field."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def size_splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut ``rows`` (key, size) into ranges of about equal size.

    A row is drawn with a chance in proportion to its size, and counts as
    often as its size exceeds one step of the sample."""
    step = max(1, total // (ranges * SAMPLES_PER_RANGE))
    draw = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(step))
    sample = rows.withColumn("hits", (F.col("size") / step).cast("long") + (draw < F.col("size") % step).cast("long"))
    cuts = [i / ranges for i in range(1, ranges)]
    found = sample.filter("hits > 0").agg(
        F.expr(f"percentile(key, array({','.join(map(str, cuts))}), hits)").alias("at")
    ).first()["at"]
    return sorted({int(x) for x in found or []})


def assign_shards(rows: DataFrame, store: StageStore, shards: int = SHARDS, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in a
    shard) to rows that have ``key`` (a hash, long) and ``size`` (positive).

    Shard sizes differ by about one row. Rows with equal keys may be split
    between neighbouring shards; an empty input gives an empty result.
    """
    totals = rows.agg(F.sum("size").alias("size"), F.count("*").alias("n")).first()
    if not totals["n"]:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    total = totals["size"]
    splitters = size_splitters(rows, total, shards * RANGES_PER_SHARD)
    bounds = F.array(*[F.lit(x).cast("long") for x in splitters]).cast("array<long>")
    ranged = rows.withColumn("range", F.size(F.filter(bounds, lambda b: b <= F.col("key"))))
    # Equal steps of the key subdivide a range evenly, as keys are hashes.
    counts = ranged.groupBy("range").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    parts = counts.select(
        "range", F.ceil(F.col("n") / rows_per_range).alias("pieces"), F.col("low").cast("double").alias("low"),
        (F.col("high").cast("double") - F.col("low") + 1).alias("width"),
    )
    ranged = ranged.join(F.broadcast(parts), "range").withColumn(
        "part", ((F.col("key").cast("double") - F.col("low")) / F.col("width") * F.col("pieces")).cast("int")
    ).drop("pieces", "low", "width")
    order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range", "part").agg(F.sum("size").alias("size"), F.count("*").alias("n")).select(
        "range", "part", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(order), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range", "part").orderBy("key", "size")
    placed = ranged.withColumns({
        "row": F.row_number().over(inside) - 1,
        "end": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)),
    }).join(starts, ["range", "part"])
    middle = F.col("bytes_before") + F.col("end") - F.col("size") / 2
    placed = keep(store, "placed", placed.select(
        *rows.columns, F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("row")).cast("long").alias("row"),
    ))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *rows.columns, "shard", (F.col("row") - F.col("first")).alias("slot"))


def write_shards(documents: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write documents as one folder per shard, ordered by slot."""
    placed = documents.join(assigned.select(key, "shard", "slot"), key)
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents to 24 shards of near-equal bytes.

    A null text counts 8 bytes and has the checksum of the empty string;
    repeated rows are placed one by one.
    """
    store = StageStore(spark)
    text = F.coalesce("text", F.lit(""))
    rows = keep(store, "sizes", corpus_table(spark, sf_dir, "documents", "doc_id", "text").select(
        "doc_id", text_bytes("text").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("doc_id").alias("key"),
    ))
    return assign_shards(rows, store).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
