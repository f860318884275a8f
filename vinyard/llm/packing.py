"""Packing of tokenized documents into as few fixed-length sequences as possible.

Documents only differ by their length here, and there are at most 1024
lengths, so the packing works on counts by length: a plan of sequence layouts,
each with the number of sequences that use it. Martello and Toth's dominance
rules first fix the sets that no alternative can beat; best-fit decreasing
packs what is left. The plan's size depends on the sequence length alone.
Spark then deals the documents of each length to the plan's places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinyard.llm.corpus import corpus_table, keep
from vinyard.llm.tokens import encoder, tokenizer_file
from vinyard.sources.tables import StageStore

SEQUENCE_TOKENS = 1024
END_ID = 2

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def dominant_partner(counts: np.ndarray, room: int) -> int | None:
    """The one item that no other choice beside a given item can beat: its
    length, 0 if nothing fits into ``room``, or None if there is no such item."""
    sizes = np.flatnonzero(counts[: room + 1])
    if not len(sizes):
        return 0
    best = int(sizes[-1])
    smallest = np.repeat(sizes[:3], np.minimum(counts[sizes[:3]], 3))[:3]
    if best == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return best
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # Two more items fit at most: the longest one wins if no pair is longer.
    other = np.searchsorted(sizes, room - sizes, side="right") - 1
    other -= (other >= 0) & (sizes[other] == sizes) & (counts[sizes] < 2)
    return None if (sizes + sizes[other])[other >= 0].max(initial=0) > best else best


def dominant_sets(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Take the dominating sets from ``counts`` (by length), as (lengths, number
    of such sets). Taking items never ends another set's dominance, so equal
    sets are fixed together."""
    fixed = []
    for s in range(capacity, 0, -1):
        while counts[s]:
            counts[s] -= 1
            partner = dominant_partner(counts, capacity - s)
            counts[s] += 1
            if partner is None:
                break
            if partner == s:
                n = int(counts[s]) // 2
            else:
                n = int(min(counts[s], counts[partner]) if partner else counts[s])
                counts[partner] -= n if partner else 0
            counts[s] -= 2 * n if partner == s else n
            fixed.append(((s, partner) if partner else (s,), n))
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts by length: the items of one length fill
    the open sequences with the least room for them, then new ones."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for s in range(capacity, 0, -1):
        left = int(counts[s])
        for room in [*sorted(r for r in by_room if r >= s), capacity]:
            groups = by_room.pop(room, []) if room < capacity else [((), left)]
            while groups and left:
                lengths, n = groups.pop()
                each = min(room // s, left)
                take = min(n, left // each)
                if n > take:
                    groups.append((lengths, n - take))
                by_room.setdefault(room - each * s, []).append((lengths + (s,) * each, take))
                left -= each * take
            if groups and room < capacity:
                by_room.setdefault(room, []).extend(groups)
    return [x for groups in by_room.values() for x in groups]


def plan_sequences(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Layouts and how many sequences use each; ``counts[n]`` items have length n."""
    counts = counts.astype(np.int64).copy()
    return dominant_sets(counts, capacity) + best_fit(counts, capacity)


def places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[int, np.ndarray]:
    """By length: rows of (first item, first sequence, offset), by first item."""
    taken = np.zeros(capacity + 1, dtype=np.int64)
    found: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            found.setdefault(length, []).append((int(taken[length]), sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return {k: np.array(v, dtype=np.int64) for k, v in found.items()}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of each document (doc_id, text): its ids with the end id, cut into
    runs of ``capacity`` if longer, the first piece taking the odd rest.
    ``nth`` numbers the pieces of one length within a task, ``part``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, enc = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64), encoder(tokenizer)
        for batch in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            out: list[tuple] = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), enc.encode(batch["text"].to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                start = 0
                for k, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    out.append((doc, k, start, end - start, zlib.crc32(ids[start:end].tobytes()), part, int(seen[end - start])))
                    seen[end - start] += 1
                    start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), schema.types)] if out else [pa.array([], t) for t in schema.types],
                schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece (a kept table of ``token_pieces``) a sequence and an offset."""
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row for each length
        counts[row["length"]] = row["n"]
    at = places(plan_sequences(counts, capacity), capacity)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    numbered = pieces.join(firsts, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("first")).alias("item"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, item = batch["length"].to_numpy(), batch["item"].to_numpy()
            sequence, offset = np.empty_like(item), np.empty_like(item)
            for size in np.unique(length):
                rows, table = length == size, at[int(size)]
                k = np.searchsorted(table[:, 0], item[rows], side="right") - 1
                sequence[rows] = table[k, 1] + item[rows] - table[k, 0]
                offset[rows] = table[k, 2]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return numbered.mapInArrow(
        deal, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_texts(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the texts of ``docs`` into sequences of at most ``capacity`` tokens.

    A null or empty text is one piece holding the end id alone; repeated rows
    are packed one by one; an empty table gives an empty result.
    """
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer or tokenizer_file(), capacity)
    return pack_pieces(keep(StageStore(spark), "pieces", pieces), capacity)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_texts(spark, corpus_table(spark, sf_dir, "documents", "doc_id", "text"))
