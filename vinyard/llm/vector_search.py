"""Nearest neighbours by inverted lists and an adaptive scan over dimensions.

Vectors are dealt to the list of their nearest centre; a query looks into the
lists nearest to it. Inside a list the vectors are rotated at random and laid
out in column blocks, so that the distance over the first columns estimates
the whole distance. After each block a hypothesis test drops the candidates
whose partial distance already says, with high confidence, that they lie
beyond the nearest ones found. Those that pass all blocks are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinyard.llm.corpus import corpus_table, keep
from vinyard.sources.tables import StageStore

#: Vectors that the centres are fitted on, at most; all vectors are indexed.
FIT_VECTORS = 20_000
MOST_LISTS = 2_048
#: Share of the true neighbours whose lists a query looks into, judged on so
#: many queries of the fitting sample, and vectors it sees at least.
RECALL = 0.97
JUDGED_QUERIES = 300
PROBED_VECTORS = 2_000
#: Vectors of a list, and queries, that one task compares.
CHUNK_VECTORS = 4_096
COLUMNS = 16
#: Confidence of the test: larger keeps more candidates.
EPSILON = 2.1


def fit_centres(vectors: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of Lloyd's k-means."""
    random = np.random.default_rng(7)
    centres = vectors[random.choice(len(vectors), lists, replace=False)]
    for _ in range(rounds):
        nearest = nearest_centres(vectors, centres, 1)[:, 0]
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=lists)
        np.add.at(sums, nearest, vectors)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centres of each vector, nearest first."""
    squares = (centres ** 2).sum(1)
    out = np.empty((len(vectors), n), dtype=np.int64)
    for i in range(0, len(vectors), 1024):
        away = squares - 2 * vectors[i:i + 1024] @ centres.T
        out[i:i + 1024] = away.argmin(1)[:, None] if n == 1 else np.argsort(away, axis=1, kind="stable")[:, :n]
    return out


def lists_to_probe(sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many nearest lists hold the share ``RECALL`` of true neighbours,
    found by comparing some sampled vectors with the whole sample."""
    asked = sample[:JUDGED_QUERIES]
    own = nearest_centres(sample, centres, 1)[:, 0]
    rank = np.argsort(nearest_centres(asked, centres, len(centres)), axis=1)
    squares, needed = (sample ** 2).sum(1), []
    for i, query in enumerate(asked):
        away = squares - 2 * sample @ query
        away[i] = np.inf
        needed.append(rank[i, own[np.argsort(away)[:k]]])
    return int(np.quantile(np.concatenate(needed), RECALL)) + 1


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]


def scan_list(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, places and exact distances of its ``k`` nearest vectors
    among ``vectors``, ties by ``ids``."""
    size = vectors.shape[1]
    turn = rotation(size)
    turned, asked = vectors @ turn, queries @ turn
    blocks = [np.ascontiguousarray(turned[:, i:i + COLUMNS]) for i in range(0, size, COLUMNS)]
    for query, own in zip(queries, asked):
        # The first vectors, measured in full, give the distance to beat.
        first = ((turned[: 8 * k] - own) ** 2).sum(1)
        limit = np.partition(first, k - 1)[k - 1] if len(first) >= k else np.inf
        alive, partial = np.arange(len(vectors)), np.zeros(len(vectors))
        for b, block in enumerate(blocks):
            part = own[b * COLUMNS:(b + 1) * COLUMNS]
            partial = partial + ((block[alive] - part) ** 2).sum(1)
            seen = min(size, (b + 1) * COLUMNS)
            if seen < size:
                inside = partial * (size / seen) <= limit * (1 + EPSILON / np.sqrt(seen)) ** 2
            else:
                inside = partial <= limit * (1 + 1e-9) + 1e-12
            alive, partial = alive[inside], partial[inside]
        exact = np.sqrt(((vectors[alive] - query) ** 2).sum(1))
        best = np.lexsort((ids[alive], exact))[:k]
        yield alive[best], exact[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, store: StageStore, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (vec_id, embedding) to each of
    ``queries``, some of the same rows, as query_id, rank, vec_id, score.

    A row is no neighbour of its own id. Vectors that are null, zero, hold null
    or non-finite components, or differ in length from most, take no part.
    Equal vectors are searched once; a query finds the smallest ids among them.
    """
    result = "query_id long, rank int, vec_id long, score double"
    usable = (F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))

    def keyed(rows: DataFrame) -> DataFrame:
        rows = rows.filter(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        return rows.withColumn("key", F.concat_ws("-", F.xxhash64("embedding"), F.xxhash64("embedding", F.lit(1))))

    rows = keyed(vectors)
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.filter(F.size("embedding") == sizes["size"])
    # A query needs no more than k + 1 ids of equal vectors, its own among them.
    order = Window.partitionBy("key").orderBy("vec_id")
    distinct = keep(store, "distinct", rows.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= k + 1)
                    .groupBy("key").agg(F.first("embedding").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = keep(store, "asked", keyed(queries).filter(F.size("embedding") == sizes["size"]).select("vec_id", "key"))
    n = distinct.count()
    draw = F.pmod(F.xxhash64("key", F.lit("fit")), F.lit(1_000_000)) / 1e6
    sample = np.array([r["embedding"] for r in distinct.filter(draw < FIT_VECTORS / n).select("embedding").collect()])
    lists = int(np.clip(np.sqrt(n), 1, min(MOST_LISTS, max(1, len(sample) // 8))))
    centres = fit_centres(sample, lists) if lists > 1 else np.zeros((1, sizes["size"]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch["embedding"].to_pylist()).reshape(batch.num_rows, -1)
            place = nearest_centres(values, centres, 1)[:, 0] if len(values) else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(place), *batch.columns], names=["list", "key", "embedding", "ids"])

    dealt = keep(store, "lists", distinct.select("key", "embedding", "ids").mapInArrow(
        deal, "list long, key string, embedding array<double>, ids array<long>"))
    counts = np.zeros(lists, dtype=np.int64)
    for r in dealt.groupBy("list").agg(F.count("*").alias("n")).collect():  # a row for each list
        counts[r["list"]] = r["n"]
    chunks = np.maximum(1, -(-counts // CHUNK_VECTORS))
    probes = lists_to_probe(sample, centres, k) if lists > 1 else 1

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch["embedding"].to_pylist()).reshape(batch.num_rows, -1)
            near = nearest_centres(values, centres, lists) if len(values) else np.zeros((0, lists), dtype=np.int64)
            enough = np.cumsum(counts[near], axis=1) - counts[near] < PROBED_VECTORS
            enough |= np.arange(lists) < probes
            row, rank = np.nonzero(enough & (counts[near] > 0))
            place = near[row, rank]
            times = chunks[place]
            row, place = np.repeat(row, times), np.repeat(place, times)
            chunk = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), pa.array(chunk), batch["key"].take(pa.array(row)), batch["embedding"].take(pa.array(row))],
                names=["list", "chunk", "key", "embedding"])

    searched = distinct.join(asked.select("key").distinct(), "key", "left_semi").select("key", "embedding").mapInArrow(
        probe, "list long, chunk long, key string, embedding array<double>")
    size_of = F.array(*[F.lit(int(c)) for c in chunks])
    split = dealt.withColumn("chunk", F.pmod(F.xxhash64("key"), F.element_at(size_of, (F.col("list") + 1).cast("int"))).cast("long"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            stored, first = np.stack(right["embedding"].to_numpy()), right["ids"].str[0].to_numpy()
            found = scan_list(np.stack(left["embedding"].to_numpy()), stored, first, k + 1)
            for key, (places, away) in zip(left["key"], found):
                out.append(pd.DataFrame({"key": key, "ids": right["ids"].to_numpy()[places], "score": away}))
        return pd.concat(out) if out else left[["key"]].iloc[:0].assign(ids=None, score=0.0)

    found = searched.groupBy("list", "chunk").cogroup(split.groupBy("list", "chunk")).applyInPandas(
        compare, "key string, ids array<long>, score double")
    nearest = Window.partitionBy("key").orderBy("score", F.col("ids")[0])
    best = keep(store, "best", found.withColumn("nth", F.row_number().over(nearest)).filter(F.col("nth") <= k + 1)
                .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("score", "ids"))).alias("found")))
    # Per query: the ids of its nearest vectors in order, its own left out.
    pairs = F.flatten(F.transform("found", lambda f: F.transform(f["ids"], lambda i: F.struct(f["score"].alias("score"), i.alias("vec_id")))))
    ranked = F.slice(F.sort_array(F.filter(pairs, lambda p: p["vec_id"] != F.col("query_id"))), 1, k)
    return asked.withColumnRenamed("vec_id", "query_id").join(best, "key").select(
        "query_id", F.posexplode(ranked).alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", "near.score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth embedding."""
    vectors = corpus_table(spark, sf_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 100 == 0), StageStore(spark))
