"""Language identification by unigram pieces, summed over all segmentations.

The pieces come from a fixed public vocabulary; each language has its own
piece probabilities. A word can be cut into pieces in many ways, and its
probability in a language is the sum over all of them, which a forward pass
over its bytes gives. Expectation-maximisation over the same sums learns the
probabilities. A text's language is the one that makes its words likeliest.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard.llm.corpus import corpus_table
from vinyard.llm.folds import fold, sample_by_group
from vinyard.llm.tokens import tokenizer_file

UNKNOWN = "und"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Longer words are scored in stretches of so many bytes.
WORD_BYTES = 32
#: Labelled documents of each language that the model is fitted on, at most.
FIT_DOCUMENTS = 2_000
FIT_ROUNDS = 4
#: Words whose segmentations are summed together.
BATCH_WORDS = 10_000
#: Scored words kept per worker process before the cache starts afresh.
CACHED_WORDS = 250_000

#: ASCII letters lowered, every other ASCII character a space, other bytes kept.
_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: An odd multiplier with well-mixed bits, for 64-bit keys of byte strings.
_MIX = 0x9E3779B97F4A7C15
_ASCII_LETTER = re.compile("[A-Za-z]")


def has_letter(text: str | None) -> bool:
    return bool(text) and (bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text)))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words, each led by a space, long ones in stretches."""
    words = [b" " + w for w in (text or "").encode().translate(_LETTERS).split()]
    if words and max(map(len, words)) > WORD_BYTES:
        words = [w[i:i + WORD_BYTES] for w in words for i in range(0, len(w), WORD_BYTES)]
    return words


class Pieces:
    """A vocabulary of byte strings as sorted 64-bit keys. A string's key is a
    polynomial in its bytes, so a lattice can extend it byte by byte to the front."""

    def __init__(self, pieces: set[bytes]):
        self.longest = max(map(len, pieces))
        keyed = sorted((self.key(p), p) for p in pieces)
        self.keys = np.array([k for k, _ in keyed], dtype=np.uint64)
        self.texts = [p for _, p in keyed]

    @staticmethod
    def key(piece: bytes) -> int:
        value = 0
        for b in piece:
            value = (value * _MIX + b + 1) % 2**64
        return value

    def __len__(self) -> int:
        return len(self.keys)


def read_pieces(path: str) -> Pieces:
    """All pieces of a vocabulary file, and every single byte."""
    with open(path, "rb") as file:
        return Pieces({base64.b64decode(line.split()[0]) for line in file if line.strip()} | {bytes([b]) for b in range(256)})


class Lattice:
    """All pieces inside each of many words, by the places where they end."""

    def __init__(self, words: list[bytes], pieces: Pieces):
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        self.order = np.array(order, dtype=np.int64)
        self.lengths = np.array([len(words[i]) for i in order], dtype=np.int64)
        width = int(self.lengths.max(initial=0))
        data = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in order), dtype=np.uint8)
        data = data.reshape(len(words), width).T.astype(np.uint64) + np.uint64(1)
        powers = [np.uint64(pow(_MIX, k, 2**64)) for k in range(pieces.longest)]
        #: (start, end, rows, piece): words are sorted, so the first ones are long enough.
        self.arcs = []
        for end in range(1, width + 1):
            n = int(np.searchsorted(-self.lengths, -end, side="right"))
            value = np.zeros(n, dtype=np.uint64)
            for start in range(end - 1, max(-1, end - pieces.longest - 1), -1):
                value = value + data[start, :n] * powers[end - start - 1]
                at = np.minimum(np.searchsorted(pieces.keys, value), len(pieces) - 1)
                rows = np.flatnonzero(pieces.keys[at] == value)
                if len(rows):
                    self.arcs.append((start, end, rows.astype(np.int32), at[rows].astype(np.int32)))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Summed probability of every way to reach each place; chances: piece x language."""
        reach = np.zeros((int(self.lengths.max(initial=0)) + 1, len(self.lengths), chances.shape[1]))
        reach[0] = 1
        for start, end, rows, piece in self.arcs:
            reach[end, rows] += reach[start, rows] * chances[piece]
        return reach

    def log_chances(self, chances: np.ndarray) -> np.ndarray:
        """Log probability of each word, in the order given, by language."""
        out = np.empty((len(self.lengths), chances.shape[1]))
        if len(out):
            out[self.order] = np.log(self.forward(chances)[self.lengths, np.arange(len(self.lengths))])
        return out

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, averaged over all segmentations (one language)."""
        reach = self.forward(chances[:, None])[:, :, 0]
        rest = np.zeros_like(reach)
        words = np.arange(len(self.lengths))
        rest[self.lengths, words] = counts[self.order] / reach[self.lengths, words]
        used = np.zeros(len(chances))
        for start, end, rows, piece in reversed(self.arcs):
            flow = rest[end, rows] * chances[piece]
            rest[start, rows] += flow
            used += np.bincount(piece, flow * reach[start, rows], len(chances))
        return used


def fit_language(texts: list[str], pieces: Pieces, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Piece probabilities of one language."""
    words = Counter(w for t in texts for w in words_of(t))
    parts = [(Lattice(list(words)[i:i + BATCH_WORDS], pieces), np.array(list(words.values())[i:i + BATCH_WORDS], dtype=float))
             for i in range(0, len(words), BATCH_WORDS)]
    chances = np.full(len(pieces), 1 / len(pieces))
    for _ in range(rounds):
        used = sum((lattice.expected(chances, counts) for lattice, counts in parts), np.full(len(pieces), 0.1))
        chances = used / used.sum()
    return chances


def fit_languages(labelled: DataFrame, vocabulary: str) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities (piece x language) from labelled
    texts (doc_id, text, lang): one task fits one language on a bounded sample."""

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        chances = fit_language(list(group["text"]), read_pieces(vocabulary))
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "chances": [chances]})

    sample = sample_by_group(labelled, "lang", "doc_id", FIT_DOCUMENTS)
    found = sorted(sample.groupBy("lang").applyInPandas(fit, "lang string, chances array<double>").collect())
    return [r["lang"] for r in found], np.array([r["chances"] for r in found]).T


class LanguageScorer:
    """Scores texts in one worker process, remembering the words it has seen."""

    def __init__(self, languages: list[str], chances: np.ndarray, vocabulary: str):
        self.languages, self.chances, self.pieces = languages, chances, read_pieces(vocabulary)
        self.known: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(languages)), dtype=np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self.known, self.scores = {}, self.scores[:0]
        split = [words_of(t) if self.languages and has_letter(t) else [] for t in texts]
        new = [w for w in set().union(*split) if w not in self.known]
        for i in range(0, len(new), BATCH_WORDS):
            part = new[i:i + BATCH_WORDS]
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
            self.scores = np.concatenate([self.scores, Lattice(part, self.pieces).log_chances(self.chances).astype(np.float32)])
        labels, scores = [], np.zeros(len(texts))
        for k, words in enumerate(split):
            if not words:
                labels.append(UNKNOWN)
                continue
            total = self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(0, dtype=float)
            chance = np.exp(total - total.max())
            labels.append(self.languages[int(total.argmax())])
            scores[k] = 1 / chance.sum()
        return labels, scores


def identify_languages(docs: DataFrame, languages: list[str], chances: np.ndarray, vocabulary: str) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior, with equal priors) to
    documents with a ``text``. Null texts and texts without a letter are ``und`` with score 0."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*kept)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = LanguageScorer(languages, chances, vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                labels, scores = scorer.predict(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(labels, pa.string()), pa.array(scores)], names=[*kept, "lang_pred", "score"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(predict, f"{types}, lang_pred string, score double")


def learn_and_identify(docs: DataFrame, vocabulary: str | None = None, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Learn from the labelled documents (doc_id, text, lang) outside the
    held-out fold, then predict the language of every document."""
    vocabulary = vocabulary or tokenizer_file(VOCABULARY)
    labelled = docs.select("doc_id", "text", "lang").filter(
        (fold("doc_id", folds) != held_out) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    return identify_languages(docs, *fit_languages(labelled, vocabulary), vocabulary)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, marking the held-out ones."""
    docs = corpus_table(spark, sf_dir, "documents", "doc_id", "text", "lang")
    vocabulary = tokenizer_file(VOCABULARY)
    labelled = docs.filter((fold("doc_id", 4) != 2) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages, chances = fit_languages(labelled, vocabulary)
    found = identify_languages(docs.select("doc_id", "text"), languages, chances, vocabulary)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
