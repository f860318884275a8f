"""Packing: plans hold every item once and waste little; pieces round-trip."""

import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vinyard.llm.packing import dominant_sets, pack_texts, plan_sequences
from vinyard.llm.tokens import tokenizer_file


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_plan_places_each_item_once_within_capacity(lengths):
    plan = plan_sequences(np.bincount(lengths, minlength=21), 20)
    placed = Counter()
    for items, n in plan:
        assert n > 0 and sum(items) <= 20
        for x in items:
            placed[x] += n
    assert placed == Counter(lengths)
    assert sum(n for _, n in plan) <= 11 / 9 * max(1, -(-sum(lengths) // 20)) + 4


def _fewest(lengths, capacity):
    """Fewest sequences, by trying every way (small inputs only)."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def place(k, rooms):
        if len(rooms) >= best[0] and k < len(lengths):
            return
        if k == len(lengths):
            best[0] = min(best[0], len(rooms))
            return
        for i in {r: i for i, r in enumerate(rooms) if r >= lengths[k]}.values():
            place(k + 1, [*rooms[:i], rooms[i] - lengths[k], *rooms[i + 1:]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best[0]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=9))
def test_fixed_sets_never_cost_a_sequence(lengths):
    counts = np.bincount(lengths, minlength=13)
    fixed = dominant_sets(counts, 12)
    rest = [n for n in range(13) for _ in range(counts[n])]
    assert sum(n for _, n in fixed) + (_fewest(rest, 12) if rest else 0) == _fewest(lengths, 12)


def test_pieces_cover_each_document_and_sequences_have_no_gaps(spark):
    texts = [None, "", "one two three", "one two three", "word " * 50, "Ärger über große Straßen. " * 9, "x<|endoftext|>y"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack_texts(spark, docs, capacity=16).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == list(np.cumsum([0, *[r["length"] for r in pieces]])[:-1])
        assert sum(r["length"] for r in pieces) == len(ids)
        assert all(r["length"] == 16 for r in pieces[1:])
        for r in pieces:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], dtype="<u4")
            assert zlib.crc32(part.tobytes()) == r["ids_crc32"]
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == list(np.cumsum([0, *[n for _, n in places]])[:-1])
        assert sum(n for _, n in places) <= 16


def test_empty_table(spark):
    assert pack_texts(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
