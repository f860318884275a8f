"""Shared steps of the corpus jobs: reading tables, keeping stages, hashing words."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from vinyard.session import table_path
from vinyard.sources.tables import StageStore

#: White space that separates words: space and the five ASCII control blanks.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes with A-Z lowered.
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)


def corpus_table(spark: SparkSession, sf_dir: str, name: str, *columns: str) -> DataFrame:
    """Columns of one input table."""
    return spark.read.parquet(table_path(sf_dir, name)).select(*columns)


def keep(store: StageStore, name: str, df: DataFrame) -> DataFrame:
    """Write a step to the shared checkpoint folder and read it back."""
    return store.save(name, df)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = np.concatenate([[np.uint64(1)], np.full(2 * n, _ODD)]).astype(np.uint64).cumprod(dtype=np.uint64)
    return _POWERS[:n]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all texts, in order, and the
    position in them at which each text begins (one more entry than texts)."""
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), dtype=np.uint8)
    inside = ~BLANK[data]
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    starts = np.flatnonzero(inside & ~before)
    ends = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
    firsts = np.searchsorted(starts, ends)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), firsts
    # A word's hash sums its bytes, each times a power given by its place in the
    # word; blanks count as zero and so leave the word before them unchanged.
    word = np.cumsum(inside & ~before) - 1
    place = np.arange(len(data)) - starts[np.maximum(word, 0)]
    powers = _powers(int(place.max(initial=0)) + 2)
    value = np.where(inside, (_LOWER[data] + np.uint64(1)) * powers[np.maximum(place, 0)], np.uint64(0))
    return mix(np.add.reduceat(value, starts)), firsts


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out = out * _ODD + words[k:k + n]
    return mix(out)
