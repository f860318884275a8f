"""Text quality by positive-unlabelled learning.

Only trusted good texts and unlabelled web text are learned from. The share of
good texts among the unlabelled ones, the class prior, is estimated first.
Then a logistic model over measures of a text's form minimises the
non-negative unbiased risk: the loss on positives, plus the loss of calling
unlabelled texts bad, less the part of it that positives among them cause,
never counted below zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard.llm.corpus import corpus_table
from vinyard.llm.folds import fold, sample_by_group

#: Positive and unlabelled texts that the model is fitted on, at most of each.
FIT_TEXTS = 12_000

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "blank": b" \t", "line": b"\n\r", "stop": b".", "comma": b",;:", "shout": b"!?", "quote": b"'\"()",
    "bar": b"|<>{}[]\\/_=~^`", "sign": b"#$%&*+@", "high": bytes(range(128, 256)),
}
_MEMBERS = np.array([[b in chars for b in range(256)] for chars in _CLASSES.values()], dtype=float).T


def text_measures(text: str | None) -> np.ndarray:
    """Shares of character classes, and how words and lines repeat; zeros for no text."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    if not n:
        return np.zeros(len(_CLASSES) + 12)
    shares = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) @ _MEMBERS / len(data)
    lengths = np.fromiter(map(len, words), np.int64, n)
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    lines = [x for x in data.split(b"\n") if x.strip()]
    return np.concatenate([shares, [
        np.log1p(n), lengths.mean() / 10, lengths.std() / 10, len(counts) / n, len(counts) / n ** 0.7,
        counts.most_common(1)[0][1] / n, sum(map(bytes.__eq__, words, words[1:])) / n, pairs / max(1, n - 1),
        len(set(lines)) / len(lines), np.log1p(n / len(lines)), sum(map(bytes.isupper, words)) / n,
        sum(map(bytes.isalnum, words)) / n,
    ]])


@dataclass
class QualityModel:
    """Logistic model over scaled measures and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, measures: np.ndarray) -> np.ndarray:
        x = np.clip((measures - self.mean) / self.scale, -6, 6)
        return np.hstack([x, x * x / 4, np.ones((len(x), 1))])

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(measures) @ self.weights, -30, 30)))


def _descend(gradient, size: int, steps: int, rate: float) -> np.ndarray:
    """Adam from zero weights."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def _chance(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled: where a positive-against-
    unlabelled score is high nearly all texts are positive, so the unlabelled
    share there, over the positive share, bounds the prior from above. Each
    half of the texts is judged by the score learned on the other half."""
    bounds = []
    for own, other in ((0, 1), (1, 0)):
        p, u = positive[own::2], unlabelled[own::2]
        if not len(p) or not len(u):
            return 0.5

        def gradient(w):
            return p.T @ (_chance(p, w) - 1) / len(p) + u.T @ _chance(u, w) / len(u) + 0.02 * w

        w = _descend(gradient, p.shape[1], 300, 0.05)
        p, u = positive[other::2] @ w, unlabelled[other::2] @ w
        if len(p) and len(u):
            bounds.append(min((u >= t).mean() / (p >= t).mean() for t in np.quantile(p, np.linspace(0, 0.4, 17))))
    return float(np.clip(np.mean(bounds or [0.5]), 0.02, 0.98))


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 1500) -> QualityModel:
    """Fit on measures of trusted positives and of unlabelled texts."""
    both = np.vstack([positive, unlabelled])
    model = QualityModel(both.mean(0), both.std(0) + 1e-6, np.zeros(0), 0.5)
    p, u = model.inputs(positive), model.inputs(unlabelled)
    model.prior = prior = estimate_prior(p, u)

    def gradient(w):
        good, any_, missed = _chance(p, w), _chance(u, w), 1e-4 * w
        # Loss of calling texts bad, with the positives' share taken out.
        bad = np.mean(-np.log1p(-np.minimum(any_, 1 - 1e-9))) - prior * np.mean(-np.log1p(-np.minimum(good, 1 - 1e-9)))
        slope = u.T @ any_ / len(u) - prior * (p.T @ good) / len(p)
        if bad < 0:
            return -slope + missed
        return prior * (p.T @ (good - 1)) / len(p) + slope + missed

    model.weights = _descend(gradient, p.shape[1], steps, 0.02)
    return model


def learn_quality(docs: DataFrame, kinds: DataFrame) -> QualityModel:
    """Fit on the texts of documents (doc_id, text) of both kinds (doc_id,
    trusted): trusted positives and unlabelled.

    Ids are sampled before their texts are looked up. Their number is bounded
    by ``FIT_TEXTS``, so they are broadcast and no text is shuffled to find its
    label. Of repeated ids, the first text in string order is taken.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_measures(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["trusted"], pa.array(rows, pa.list_(pa.float64()))], names=["trusted", "measures"])

    chosen = docs.join(F.broadcast(sample_by_group(kinds, "trusted", "doc_id", FIT_TEXTS)), "doc_id")
    texts = chosen.groupBy("doc_id", "trusted").agg(F.min("text").alias("text"))
    rows = texts.select("text", "trusted").mapInArrow(measure, "trusted boolean, measures array<double>").collect()
    groups = [np.array([r["measures"] for r in rows if r["trusted"] == kind]) for kind in (True, False)]
    if not all(map(len, groups)):  # nothing to learn from: every text scores one half
        size = len(text_measures(""))
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(2 * size + 1), 0.5)
    return fit_quality(*groups)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and quality score (0 to 1) of each whole text; null counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_measures(t) for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(model.score(rows) if len(rows) else [], pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document. Trusted positives are the documents labelled good
    in the learning folds; unlabelled are those without a label there."""
    docs = corpus_table(spark, sf_dir, "documents", "doc_id", "text")
    labels = corpus_table(spark, sf_dir, "labels", "doc_id", "quality").filter("quality is not null")
    held_out = fold("doc_id", 3) == 1
    best = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = docs.select("doc_id").filter(~held_out).distinct().join(best, "doc_id", "left")
    kinds = known.filter("quality is null or quality = 1").select("doc_id", F.col("quality").isNotNull().alias("trusted"))
    model = learn_quality(docs, kinds)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
