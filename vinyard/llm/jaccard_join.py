"""Exact Jaccard join of documents on sets of word shingles.

Two sets that link differ in few shingles. Dealt by hash into somewhat more
parts than that, they hold some parts in common, down to the last shingle, and
must share one of their first few parts in any order common to all sets. The
index lists hold these first parts, fullest first. Unlike single shingles, whole
parts are seldom equal by chance, also among very many documents, so most sets
meet no other. Sets in one list, directly or through others, form a family, and
no link leaves a family.

Inside a family the sets are indexed by shingle, in order of size, and a set's
list entries outside the sizes it can link with are skipped. The overlaps of
one set with all others are counted once; those of a similar set are derived
from them, by the lists of the few shingles in which the two sets differ.

A family may hold any part of all documents. Large ones are cut by set size
into chunks that fit a task; each two chunks whose sizes can link are compared
in a task of their own, and the links of all tasks are then followed together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinyard.llm.components import connected_components
from vinyard.llm.corpus import corpus_table, keep, mix, shingle_hashes, word_hashes
from vinyard.sources.tables import StageStore

#: Parts of a set, as a multiple of those that it has to show.
PARTS = 1.5
#: Shingles in one chunk of a family; a task holds two chunks at a time.
CHUNK_SHINGLES = 1_000_000


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; a text with fewer words than
    ``size`` is one shingle, a text without words has none."""
    words, firsts = word_hashes(texts)
    return [np.unique(shingle_hashes(words[a:b], min(size, b - a))) if b > a else words[:0] for a, b in zip(firsts, firsts[1:])]


@cache
def size_band(n: int, percent: int) -> tuple[int, int]:
    """The smallest and largest set size of the band that holds size ``n``. Sets
    whose sizes can link lie in the same band or in neighbouring ones."""
    low, high = 1, 1
    while high < n:
        low = high + 1
        high = max(low, low * 100 * 100 // (percent * percent))
    return low, high


def first_parts(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts that a set shows: sets that link share one of them.

    How many parts there are depends on the band of the larger set, so a set is
    also dealt out for the next band if it can link with a set in there. How many
    are shown depends on the largest set of the band that it can link with."""
    n, found = len(shingles), []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    low, high = size_band(n, percent)
    while low <= n * 100 // percent:
        # One more than the shingles in which linked sets differ.
        shown = (n + min(high, n * 100 // percent)) * (100 - percent) // (100 + percent) + 1
        parts = int(PARTS * (2 * high * (100 - percent) // (100 + percent) + 1))
        # Shingles are hashes in ascending order, so each part is a run of them.
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        held = np.bincount(part.astype(np.int64), minlength=parts)
        ends = np.cumsum(held)
        keys = mix(mix(sums[ends] - sums[ends - held]) + np.uint64(high << 32) + np.arange(parts, dtype=np.uint64))
        found.append(keys[np.lexsort((keys, -held))[:shown]])
        low, high = size_band(high + 1, percent)
    return np.concatenate(found)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is linked to, directly or through others."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ordered = [sets[i] for i in order]
    sizes = np.array([len(s) for s in ordered])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    distinct, members = np.unique(np.concatenate(ordered), return_inverse=True)
    # Index lists: the sets that hold each shingle, smallest first.
    by_shingle = np.argsort(members, kind="stable")
    holders = np.searchsorted(starts, by_shingle, side="right") - 1
    lists = np.concatenate([[0], np.cumsum(np.bincount(members, minlength=len(distinct)))])
    group = np.arange(len(sets))
    done = np.zeros(len(sets), dtype=bool)
    marked, other = np.zeros(len(distinct), dtype=bool), np.zeros(len(distinct), dtype=bool)

    def count(shingles: np.ndarray) -> np.ndarray:
        """How many of the given shingles each set holds."""
        length = lists[shingles + 1] - lists[shingles]
        at = np.repeat(lists[shingles] - np.cumsum(length) + length, length) + np.arange(int(length.sum()))
        return np.bincount(holders[at], minlength=len(sets))

    def answer(x: int, overlap: np.ndarray) -> None:
        done[x] = True
        linked = np.flatnonzero(100 * overlap >= percent * (sizes[x] + sizes - overlap))
        joined = np.unique(group[linked])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]

    for pivot in range(len(sets)):
        if done[pivot]:
            continue
        own = members[starts[pivot]:starts[pivot + 1]]
        overlap = count(own)
        answer(pivot, overlap)
        marked[own] = True
        for x in np.flatnonzero(~done & (2 * overlap > sizes)):
            low = np.searchsorted(sizes, -(-percent * sizes[x] // 100))
            high = np.searchsorted(sizes, sizes[x] * 100 // percent, side="right")
            if (group[low:high] == group[x]).all():  # nothing new can be linked
                done[x] = True
                continue
            mine = members[starts[x]:starts[x + 1]]
            other[mine] = True
            answer(x, overlap + count(mine[~marked[mine]]) - count(own[~other[own]]))
            other[mine] = False
        marked[own] = False
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, group, order)
    out = np.empty(len(sets), dtype=np.int64)
    out[order] = first[group]
    return out


def compared_chunks(members: DataFrame, store: StageStore, percent: int, chunk_shingles: int) -> DataFrame:
    """Add ``tasks`` to sets (set_id, family, n_shingles): the pairs of chunks
    (left, right) of its family in which a set is compared.

    Chunks follow each other in set size, and sets of one size are dealt out by
    their id. Neighbours are always compared, so every chunk is in some pair; a
    family of one chunk is compared with itself.
    """
    # Only the counts of each size are put in order, never the sets.
    sizes = members.groupBy("family", "n_shingles").agg(F.sum("n_shingles").alias("held"))
    smaller = Window.partitionBy("family").orderBy("n_shingles").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("held").over(smaller), F.lit(0)))
    place = F.col("before") + F.col("held") * (F.pmod("set_id", F.lit(1 << 20)) / (1 << 20))
    placed = keep(store, "placed", members.join(sizes, ["family", "n_shingles"]).withColumn(
        "chunk", F.floor(place / chunk_shingles)).drop("held", "before"))
    chunks = placed.groupBy("family", "chunk").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    chunks = chunks.withColumns({
        "number": F.row_number().over(Window.partitionBy("family").orderBy("chunk")),
        "chunks": F.count("*").over(Window.partitionBy("family"))})
    left = chunks.select("family", "chunks", F.col("number").alias("left"), F.col("most").alias("left_most"), F.col("chunk").alias("left_chunk"))
    right = chunks.select("family", F.col("number").alias("right"), F.col("least").alias("right_least"), F.col("chunk").alias("right_chunk"))
    ahead = F.col("right") - F.col("left")
    pairs = left.join(right, "family").filter(
        (F.col("chunks") == 1) | (ahead == 1) | (ahead > 1) & (percent * F.col("right_least") <= 100 * F.col("left_most")))
    tasks = pairs.select("family", F.struct("left", "right").alias("task"), F.explode(
        F.array_distinct(F.array("left_chunk", "right_chunk"))).alias("chunk")).groupBy("family", "chunk").agg(F.collect_list("task").alias("tasks"))
    return placed.join(tasks, ["family", "chunk"]).drop("chunk")


def linked_documents(docs: DataFrame, store: StageStore, percent: int = 90, size: int = 3,
                     chunk_shingles: int = CHUNK_SHINGLES) -> DataFrame:
    """doc_id, n_shingles and component_id of documents (doc_id, text).

    Two documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; the component is the smallest
    doc_id reachable by links. Null texts and texts without words have no
    shingle and link with nothing. Equal sets are compared once, and are told
    apart by a 64-bit hash. Repeated rows come back each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed: set[int | None] = {None}  # a task lists equal sets once
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                sets = shingle_sets(rows["text"].to_pylist(), size)
                ids = [int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0] >> np.uint64(1)) if len(s) else None for s in sets]
                parts = []
                for own, found in zip(ids, sets):
                    parts.append(None if own in listed else first_parts(found, percent).view(np.int64))
                    listed.add(own)
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                    pa.array(parts, pa.list_(pa.int64())),
                ], names=["doc_id", "n_shingles", "set_id", "parts"])

    sets = keep(store, "sets", docs.mapInArrow(index, "doc_id long, n_shingles long, set_id long, parts array<long>"))
    # Entries are many, so they are dealt out once, and each list ties its sets to the smallest.
    listed = sets.select(F.col("set_id").alias("a"), F.explode("parts").alias("part"))
    meet = listed.withColumn("b", F.min("a").over(Window.partitionBy("part"))).filter("a != b").select("a", "b")
    families = connected_components(meet, store, "families").select(F.col("node").alias("set_id"), F.col("root").alias("family"))
    # One document stands for all with the same set.
    members = keep(store, "members", sets.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")).join(families, "set_id"))
    chosen = compared_chunks(members, store, percent, chunk_shingles)
    compared = docs.join(members.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = compared.join(chosen, "doc_id").select("family", F.inline("tasks"), "set_id", "text")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, held = None, [], []

        def close() -> pa.RecordBatch:
            links = [(ids[i], ids[first]) for i, first in enumerate(linked_groups(held, percent)) if i != first]
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                for *own, set_id, found in zip(
                        *(rows[c].to_pylist() for c in ("family", "left", "right", "set_id")), shingle_sets(rows["text"].to_pylist(), size)):
                    if own != task and held:
                        yield close()
                        ids, held = [], []
                    task = own
                    ids.append(set_id)
                    held.append(found)
        if held:
            yield close()

    task = ["family", "left", "right"]
    links = texts.repartition(*task).sortWithinPartitions(*task).mapInArrow(link, "a long, b long")
    groups = connected_components(links, store, "groups").select(F.col("node").alias("set_id"), F.col("root").alias("group"))
    placed = sets.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    smallest = placed.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all documents whose three-word shingles agree to 90 %."""
    return linked_documents(corpus_table(spark, sf_dir, "documents", "doc_id", "text"), StageStore(spark))
