"""Removed bytes equal those found by comparing all strings."""

import random
from collections import Counter

import pytest

from vinyard.llm.repeats import cut_repeats, find_repeats, join_apart, remove_repeats
from vinyard.sources.tables import StageStore


def _expected(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), spans))
    return out


def _texts(seed):
    chance = random.Random(seed)
    word = lambda: "".join(chance.choices("abdeéß", k=chance.randint(1, 7)))
    passages = [" ".join(word() for _ in range(n)) for n in (8, 14, 30, 60)]
    texts = [None, "", "x", "ab" * 300, "a" * 500, "a" * 37]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(chance.randint(0, 40))) for _ in range(3)]
        parts.insert(1, chance.choice(passages)[chance.randint(0, 9):])
        texts.append(" ".join(parts))
    return texts + texts[10:16] + [texts[20][:150] + "!" + texts[20][150:]]


@pytest.mark.parametrize("length", [40, 75])
def test_same_as_comparing_all_strings(spark, length):
    texts = _texts(length)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(5)
    rows = {r["doc_id"]: (bytes(r["kept"]), r["n_spans"]) for r in remove_repeats(docs, StageStore(spark), length).collect()}
    assert [rows[i] for i in range(len(texts))] == _expected(texts, length)


def test_busy_groups_are_dealt_out_with_the_same_result(spark):
    docs = spark.createDataFrame(list(enumerate(_texts(3))), "doc_id long, text string")
    starts = []
    for most in (1, 10_000):
        rows = find_repeats(docs, StageStore(spark), 50, most_segments=most).collect()
        starts.append({(r["doc_id"], i) for r in rows for a, b in zip(r["runs"][::2], r["runs"][1::2]) for i in range(a, b)})
    assert starts[0] == starts[1] != set()


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "word " * 9 + "end"), (1, "word " * 9 + "end"), (None, "other " * 3)], "doc_id long, text string")
    rows = remove_repeats(docs, StageStore(spark), 48).collect()
    assert sorted(bytes(r["kept"]) for r in rows) == [b"", b"", b"other other other "]
    assert remove_repeats(docs.limit(0), StageStore(spark), 48).count() == 0


def test_passages_of_many_short_words_go_too(spark):
    short = lambda first, n: " ".join(f"{chr(97 + i % 26)}{i}" for i in range(first, first + n))
    long, brief = short(0, 55), short(100, 50)
    assert len(long) < 256 and len(brief) < 256
    docs = [(1, f"One {long} end"), (2, f"Two é {long}"), (3, f"Three {brief}."), (4, f"Four {brief}!"), (5, None), (6, "")]
    found = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), StageStore(spark), 256, 51)
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in found.collect()} == {
        1: "One  end", 2: "Two é ", 3: docs[2][1], 4: docs[3][1], 5: "", 6: ""}


def test_words_run_together_only_where_they_did_before():
    assert join_apart(["one", "two"], [" gone "]) == "one two"
    assert join_apart(["one ", "two"], ["gone "]) == "one two"
    assert join_apart(["一二", "三"], ["四五"]) == "一二三"
    assert join_apart(["", "", "end"], [" a ", "b"]) == "end"
    assert join_apart(["one", "", "two"], [" a", "b"]) == "one two"


def test_cut_stretches_and_pieces_make_up_the_text():
    assert cut_repeats(b"abcdefghij", [6, 7, 1, 2, 2, 3], 3) == ([b"a", b"f", b"j"], [b"bcde", b"ghi"])
    assert cut_repeats(b"abc", None, 3) == ([b"abc"], [])
