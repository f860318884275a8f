"""Benchmark decontamination: short test items found inside long documents.

A short item is a tiny part of a long document, so their sets of five-word
shingles hardly overlap as wholes. Items are therefore grouped by size, and
for each size class every document is covered with overlapping windows twice
as long as the class's items, where a contained item is a large share. Windows
and items that agree in any MinHash value are candidates; the exact share of
the item's shingles in the document decides.

The shortest items have too few shingles to show in a window's MinHash values.
For them every document that holds any of their shingles is a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard.llm.corpus import corpus_table, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 32
#: Most shingles of the items that are looked up shingle by shingle.
SMALLEST_CLASS = 16
#: Items matched in one pass over the documents; more take further passes.
ITEMS_PER_PASS = 5_000
_MARKS = 1 << 20

_random = np.random.default_rng(11)
_XOR = _random.integers(0, 2**63, HASHES, dtype=np.uint64)
_FACTOR = _random.integers(0, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)


class ItemIndex:
    """MinHash values of items by size class, and their exact shingles."""

    def __init__(self, texts: list[str | None]):
        words, firsts = word_hashes(texts)
        self.shingles = [np.unique(shingle_hashes(words[a:b], SHINGLE_WORDS)) for a, b in zip(firsts, firsts[1:])]
        sizes = np.array([len(s) for s in self.shingles], dtype=np.int64)
        short = np.flatnonzero(sizes <= SMALLEST_CLASS)
        single = np.concatenate([np.zeros(0, dtype=np.uint64), *(self.shingles[i] for i in short)])
        order = np.argsort(single, kind="stable")
        #: Shingles of short items in order, the item of each, and marks of those there are.
        self.single, self.holders = single[order], np.repeat(short, sizes[short])[order]
        self.marks = np.zeros(_MARKS, dtype=bool)
        self.marks[(single % np.uint64(_MARKS)).astype(np.int64)] = True
        #: (most shingles, hash number -> marks, {(hash number, value): items})
        self.classes = []
        top = SMALLEST_CLASS
        while (sizes > top // 2 * (top > SMALLEST_CLASS)).any():
            members = np.flatnonzero((sizes <= top) & (sizes > top // 2)) if top > SMALLEST_CLASS else []
            marks, owners = np.zeros((HASHES, _MARKS), dtype=bool), {}
            for k in range(HASHES):
                for i in members:
                    value = ((self.shingles[i] ^ _XOR[k]) * _FACTOR[k]).min()
                    marks[k, int(value) % _MARKS] = True
                    owners.setdefault((k, int(value)), []).append(int(i))
            self.classes.append((top, marks if len(members) else None, owners))
            top *= 2

    def _short(self, shingles: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) of short items with any shingle in a text."""
        at = np.flatnonzero(self.marks[(shingles % np.uint64(_MARKS)).astype(np.int64)])
        first = np.searchsorted(self.single, shingles[at])
        past = np.searchsorted(self.single, shingles[at], side="right")
        held = past > first
        text = np.searchsorted(starts, at[held], side="right") - 1
        # A shingle that a text repeats counts once.
        text, first, past = np.unique(np.stack([text, first[held], past[held]]), axis=1)
        items = self.holders[np.repeat(first, past - first) + _within(past - first)]
        return set(zip(np.repeat(text, past - first).tolist(), items.tolist()))

    def search(self, texts: list[str | None], threshold: float) -> list[tuple[int, int, float]]:
        """(text number, item number, containment) of every contained item."""
        words, firsts = word_hashes(texts)
        if len(words) < SHINGLE_WORDS or not self.classes:
            return []
        shingles = shingle_hashes(words, SHINGLE_WORDS)
        counts = np.maximum(np.diff(firsts) - SHINGLE_WORDS + 1, 0)
        filled = np.flatnonzero(counts)
        if not len(filled):
            return []
        # Only shingles inside one text, texts one after another.
        own = np.repeat(firsts[filled], counts[filled]) + _within(counts[filled])
        shingles, starts = shingles[own], np.concatenate([[0], np.cumsum(counts[filled])])
        found = self._short(shingles, starts)
        steps = -(-counts[filled] // SMALLEST_CLASS)
        at = np.repeat(starts[:-1], steps) + _within(steps) * SMALLEST_CLASS
        least = np.empty((HASHES, len(at)), dtype=np.uint64)
        for k in range(HASHES):
            least[k] = np.minimum.reduceat((shingles ^ _XOR[k]) * _FACTOR[k], at)
        for _, marks, owners in self.classes:
            text = np.repeat(np.arange(len(filled)), steps)
            if marks is not None:
                # A window is a stretch and the next one of the same text.
                window = least.copy()
                joined = np.flatnonzero(text[1:] == text[:-1])
                window[:, joined] = np.minimum(least[:, joined], least[:, joined + 1])
                for k in range(HASHES):
                    for w in np.flatnonzero(marks[k][(window[k] % np.uint64(_MARKS)).astype(np.int64)]):
                        found.update((int(text[w]), i) for i in owners.get((k, int(window[k, w])), ()))
            ends = np.cumsum(steps)
            steps = -(-steps // 2)
            at = np.repeat(ends - np.diff(np.concatenate([[0], ends])), steps) + _within(steps) * 2
            least = np.minimum.reduceat(least, at, axis=1)
        out = []
        for t, pairs in groupby(sorted(found), key=lambda pair: pair[0]):
            inside = np.unique(shingles[starts[t]:starts[t + 1]])
            for _, i in pairs:
                share = float(np.isin(self.shingles[i], inside, assume_unique=True).mean())
                if share >= threshold:
                    out.append((int(filled[t]), i, share))
        return out


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive runs of the given lengths."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def find_items(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """Pairs (doc_id, item_id, containment) where a document (doc_id, text)
    holds at least ``threshold`` of an item's (item_id, text) shingles.

    Texts of fewer than five words, null and empty ones hold nothing and are
    held by nothing. Equal items are reported each; repeated documents too.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, containment double"
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).select(
            F.col("item_id").cast("long"), "text").collect()
        ids, texts = [r["item_id"] for r in block], [r["text"] for r in block]

        def search(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts)
            for batch in batches:
                for start in range(0, batch.num_rows, 500):
                    part = batch.slice(start, 500)
                    rows = index.search(part["text"].to_pylist(), threshold)
                    yield pa.RecordBatch.from_arrays([
                        part["doc_id"].take(pa.array([r[0] for r in rows], pa.int64())),
                        pa.array([ids[r[1]] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.float64()),
                    ], names=["doc_id", "item_id", "containment"])

        part = docs.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items contained in any document."""
    return find_items(corpus_table(spark, sf_dir, "documents", "doc_id", "text"),
                      corpus_table(spark, sf_dir, "benchmark", "item_id", "text"))
