"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is a repeat when it starts anywhere else, in the
same document or another; every byte that a repeat covers is removed.

Each string is tied to an anchor, the place of the smallest byte-gram hash
near its start, so equal strings have equal anchors at equal distance. Strings
that share an anchor form one segment of text. Segments whose anchors begin
the same bytes meet in one task; those met by no other are unique and drop out
before any text is moved, and equal segments are kept once, with their number.
A suffix array over the segments' blocks, aligned at the anchors, groups all
places from which the text agrees, and the few bytes before and behind the
agreeing blocks tell which strings are equal as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard.llm.corpus import BLANK, corpus_table, keep, mix
from vinyard.llm.suffix_array import suffix_array
from vinyard.sources.tables import StageStore

LENGTH = 400
GRAM = 8
#: Bytes of segments that one suffix array covers (a little more for the last group).
BATCH_BYTES = 1_000_000
#: Different segments that may meet in one task; the strings of larger groups
#: are dealt out one by one, by their own hash.
MOST_SEGMENTS = 20_000

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


def anchor_span(length: int) -> int:
    """Starts that may share an anchor: below two thirds of the string."""
    return max(1, length * 16 // 25)


def segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and anchor of each segment of a text."""
    starts = len(text) - length + 1
    if starts <= 0:
        return (np.zeros(0, dtype=np.int64),) * 3
    span = anchor_span(length)
    data = np.frombuffer(text + bytes(GRAM), dtype=np.uint8)
    grams = mix(np.ndarray((starts + span - 1,), "<u8", data, strides=(1,)).astype(np.uint64))
    # Hash above, place below: the minimum of a stretch names its place, leftmost first.
    bits = np.uint64(max(1, len(text).bit_length()))
    least, reach = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64), 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return first, np.diff(np.append(first, starts)), anchors[first]


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that give the hash of any stretch, and the factors that
    make it independent of where the stretch lies."""
    n = len(data) + 1
    powers = np.full(n, _BASE, dtype=np.uint64)
    inverse = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)
    return np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * powers[:-1], dtype=np.uint64)]), inverse


def repeated_starts(texts: list[bytes], anchors: np.ndarray, copies: np.ndarray, length: int) -> list[np.ndarray]:
    """Offsets in each segment at which a string of ``length`` bytes starts that
    occurs more than once among all ``texts``; ``anchors`` are offsets too, and
    ``copies`` says for how many equal segments each text stands."""
    block = max(1, min(64, length // 6))
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    bases = np.cumsum(sizes) - sizes
    # Blocks lie at whole distances from the anchor, so equal strings are cut alike.
    lead = anchors % block
    blocks = np.maximum(sizes - lead, 0) // block
    ends = np.cumsum(blocks)
    owner = np.repeat(np.arange(len(texts)), blocks)
    at = (bases + lead)[owner] + (np.arange(len(owner)) - (ends - blocks)[owner]) * block
    sums, inverse = _sums(data)

    def stretch(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))

    symbols = np.unique(stretch(at, at + block), return_inverse=True)[1]
    order = suffix_array(symbols)
    # Every start, the block boundary behind it, and the whole blocks from there.
    starts = sizes - length + 1
    segment = np.repeat(np.arange(len(texts)), starts)
    offset = np.arange(len(segment)) - (np.cumsum(starts) - starts)[segment]
    ahead = anchors[segment] - offset
    head = ahead % block
    boundary = (ends - blocks)[segment] + (offset + head - lead[segment]) // block
    whole = (length - head) // block
    key = mix(ahead.astype(np.uint64))
    padded = np.append(symbols, np.full(length // block + 1, -1))
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    for depth in range(1, length // block + 1):
        same &= padded[order[1:] + depth - 1] == padded[order[:-1] + depth - 1]
        rows = whole == depth
        if rows.any():
            agree = np.empty(len(order), dtype=np.int64)
            agree[order] = np.concatenate([[0], np.cumsum(~same)])
            key[rows] ^= mix(agree[boundary[rows]].astype(np.uint64) + np.uint64(depth << 40))
    place = bases[segment] + offset
    key = mix(key + stretch(place, place + head))
    key = mix(key + stretch(place + head + whole * block, place + length))
    _, string = np.unique(key, return_inverse=True)
    repeated = np.bincount(string, copies[segment])[string] > 1
    return [o[r] for o, r in zip(np.split(offset, np.cumsum(starts)[:-1]), np.split(repeated, np.cumsum(starts)[:-1]))]


def _runs(offsets: np.ndarray) -> list[int]:
    """Consecutive offsets as first, past last, first, past last, ..."""
    if not len(offsets):
        return []
    breaks = np.flatnonzero(np.diff(offsets) != 1)
    return np.stack([np.append(offsets[0], offsets[breaks + 1]), np.append(offsets[breaks], offsets[-1]) + 1], axis=1).ravel().tolist()


def find_repeats(docs: DataFrame, store: StageStore, length: int = LENGTH, most_segments: int = MOST_SEGMENTS) -> DataFrame:
    """Starts of repeated strings by document: doc_id, text_key (a hash of the
    text, as ids may repeat) and runs of array [first, past last, ...]."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", text_key("text"))
    core = length - anchor_span(length) + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "start", "starts", "anchor", "core", "content"]
        digest = xxhash.xxh3_64_intdigest
        for batch in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            out: list[list] = [[] for _ in names]
            for doc, text, key in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "text_key"))):
                text = text.encode()
                first, count, anchor = segments(text, length)
                n, place = len(first), first.tolist()
                for column, values in zip(out, (
                        [doc] * n, [key] * n, place, count.tolist(), (anchor - first).tolist(),
                        [digest(text[a:a + core]) >> 1 for a in anchor.tolist()],
                        [digest(text[a:a + c + length - 1]) >> 1 for a, c in zip(place, count.tolist())])):
                    column.extend(values)
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=names)

    found = keep(store, "segments", docs.mapInArrow(
        cut, "doc_id long, text_key long, start int, starts int, anchor int, core long, content long"))
    met = found.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1").select("core")
    shared = keep(store, "shared", found.join(met, "core"))
    # One segment stands for all equal ones.
    kinds = shared.groupBy("core", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "starts", "anchor")).alias("one"))
    kinds = keep(store, "kinds", kinds.select("core", "content", "copies", "one.*"))
    busy = kinds.groupBy("core").agg(F.count("*").alias("kinds")).filter(F.col("kinds") > most_segments).select("core", F.lit(True).alias("busy"))
    wanted = kinds.join(busy, "core", "left").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(
        "core", "content", "copies", "start", "starts", "anchor", F.coalesce("busy", F.lit(False)).alias("busy"))).alias("parts"))
    texts = docs.dropDuplicates(["doc_id", "text_key"]).withColumn("id", F.coalesce("doc_id", F.lit(-1))).drop("doc_id").join(
        wanted.withColumn("id", F.coalesce("doc_id", F.lit(-1))), ["id", "text_key"]).select("text", "parts")

    def slice_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, parts in zip(batch["text"], batch["parts"]):
                text, parts = text.as_py().encode(), parts.as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([p[c] for p in parts], t) for c, t in zip(("core", "content", "copies", "anchor", "busy"), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_()))
                ] + [pa.array([text[p["start"]:p["start"] + p["starts"] + length - 1] for p in parts], pa.binary())],
                    names=["core", "content", "copies", "anchor", "busy", "segment"])

    cutout = keep(store, "texts", texts.mapInArrow(
        slice_out, "core long, content long, copies long, anchor int, busy boolean, segment binary"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None

        def close() -> pa.RecordBatch:
            cores, contents, copies, anchors, text = zip(*held)
            starts = repeated_starts(list(text), np.array(anchors, dtype=np.int64), np.array(copies), length)
            return pa.RecordBatch.from_arrays(
                [pa.array(cores, pa.int64()), pa.array(contents, pa.int64()), pa.array(map(_runs, starts), pa.list_(pa.int32()))],
                names=["core", "content", "runs"])

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("core", "content", "copies", "anchor", "segment"))):
                if size > BATCH_BYTES and row[0] != last:
                    yield close()
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[4]), row[0]
        if held:
            yield close()

    runs = cutout.filter("not busy").repartition("core").sortWithinPartitions("core").mapInArrow(
        compare, "core long, content long, runs array<int>")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for core_, content, copies, segment in zip(*(batch[c].to_pylist() for c in ("core", "content", "copies", "segment"))):
                n = len(segment) - length + 1
                strings = [xxhash.xxh3_64_intdigest(segment[i:i + length]) >> 1 for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([core_] * n), pa.array([content] * n), pa.array([copies] * n), pa.array(range(n), pa.int32()), pa.array(strings)],
                    names=["core", "content", "copies", "offset", "string"])

    if not busy.isEmpty():
        dealt = keep(store, "single", cutout.filter("busy").mapInArrow(
            single, "core long, content long, copies long, offset int, string long"))
        again = dealt.groupBy("string").agg(F.sum("copies").alias("n")).filter("n > 1").select("string")
        each = dealt.join(again, "string").groupBy("core", "content").agg(F.collect_list("offset").alias("offsets"))
        runs = runs.union(each.select("core", "content", F.flatten(F.transform("offsets", lambda o: F.array(o, o + 1)))))
    runs = keep(store, "runs", runs.filter(F.size("runs") > 0))
    shifted = F.transform("runs", lambda r: r + F.col("start"))
    return shared.join(runs, ["core", "content"]).groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list(shifted)).alias("runs"))


def find_short_passages(docs: DataFrame, store: StageStore, words: int, length: int) -> DataFrame:
    """Repeated strings of ``words`` words that are shorter than ``length``
    bytes, in the form of ``find_repeats``.

    Only such strings can escape a search for ``length`` bytes. They are few,
    so each is hashed and counted as a whole.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", text_key("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "start", "past", "string"]
        for batch in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            out: list[list] = [[] for _ in names]
            for doc, text, key in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "text_key"))):
                text = text.encode()
                inside = np.concatenate([[False], ~BLANK[np.frombuffer(text, dtype=np.uint8)], [False]])
                edges = np.flatnonzero(inside[1:] != inside[:-1])
                first, past = edges[::2][:max(0, len(edges) // 2 - words + 1)], edges[1::2][words - 1:]
                short = past - first < length
                for a, b in zip(first[short].tolist(), past[short].tolist()):
                    for column, value in zip(out, (doc, key, a, b, xxhash.xxh3_64_intdigest(text[a:b]) >> 1)):
                        column.append(value)
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=names)

    found = keep(store, "short", docs.mapInArrow(cut, "doc_id long, text_key long, start int, past int, string long"))
    again = found.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    # A run ends ``length`` - 1 bytes before what it covers.
    run = F.array(F.col("start"), F.col("past") - F.lit(length - 1))
    return found.join(again, "string").groupBy("doc_id", "text_key").agg(F.flatten(F.collect_set(run)).alias("runs"))


def text_key(text: str):
    """The key by which texts of equal ids are told apart."""
    return F.xxhash64(text)


def cut_repeats(text: bytes, runs: list[int] | None, length: int) -> tuple[list[bytes], list[bytes]]:
    """Remaining pieces of a text, and the stretches removed between them."""
    if not runs:
        return [text], []
    pairs = np.array(runs, dtype=np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    pairs[:, 1] += length - 1
    kept, gone, at = [], [], 0
    for start, end in pairs.tolist():
        if start > at or not gone:
            kept.append(text[at:start])
            gone.append((start, end))
        at = max(at, end)
        gone[-1] = (gone[-1][0], at)
    return [*kept, text[at:]], [text[a:b] for a, b in gone]


def join_apart(pieces: list[str], gone: list[str]) -> str:
    """Join the pieces of a text, with a space where white space went with the
    stretch between them and two words would run together."""
    out, apart = "", False
    for piece, before in zip(pieces, ["", *gone]):
        apart = apart or any(map(str.isspace, before))
        if piece:
            out += " " + piece if apart and out and not (out[-1].isspace() or piece[0].isspace()) else piece
            apart = False
    return out


def remove_repeats(docs: DataFrame, store: StageStore, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``kept_text`` (their whole characters)
    and ``n_spans`` (removed stretches) to documents with doc_id and text.

    With ``words``, repeated strings of so many words go as well, however short,
    and in ``kept_text`` a space parts words that stood apart before a cut.
    A null text is empty; repeated rows are repeats of each other; other texts
    shorter than ``length`` bytes are never touched.
    """
    names = [c for c in docs.columns if c not in ("kept", "kept_text", "n_spans")]
    repeats = find_repeats(docs, store, length)
    if words:
        repeats = repeats.unionByName(find_short_passages(docs, store, words, length)).groupBy("doc_id", "text_key").agg(
            F.flatten(F.collect_list("runs")).alias("runs"))
    keyed = docs.select(*names, text_key(F.coalesce("text", F.lit(""))).alias("repeat_key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("repeat_id"))
    joined = keyed.join(repeats.select(
        F.col("text_key").alias("repeat_key"), F.coalesce("doc_id", F.lit(-1)).alias("repeat_id"), F.col("runs").alias("repeat_runs")),
        ["repeat_id", "repeat_key"], "left").select(*names, "repeat_runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            kept, texts, spans = [], [], []
            for text, runs in zip(batch["text"].to_pylist(), batch["repeat_runs"].to_pylist()):
                pieces, gone = cut_repeats((text or "").encode(), runs, length)
                kept.append(b"".join(pieces))
                # A piece is cut from valid text, so only a character at its ends can be broken.
                whole = [p.decode(errors="ignore") for p in pieces]
                texts.append(join_apart(whole, [g.decode(errors="ignore") for g in gone]) if words else "".join(whole))
                spans.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(kept, pa.binary()), pa.array(texts, pa.string()), pa.array(spans, pa.int64())],
                names=[*names, "kept", "kept_text", "n_spans"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema.fields)
    return joined.mapInArrow(cut, f"{types}, kept binary, kept_text string, n_spans long")


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every repeated string of 400 bytes from all documents; ``text`` is what remains."""
    docs = corpus_table(spark, sf_dir, "documents", "doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(docs, StageStore(spark)).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"), F.col("kept_text").alias("text"))
