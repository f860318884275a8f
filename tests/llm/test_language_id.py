"""Summed segmentations, and held-out accuracy on made-up languages."""

import random

import numpy as np

from vinyard.llm.language_id import Lattice, Pieces, learn_and_identify, read_pieces
from vinyard.llm.tokens import tokenizer_file


def test_forward_pass_sums_all_segmentations():
    pieces = Pieces({b"a", b"b", b"ab", b"ba", b"aba", b"babababababa"})
    chances = np.random.default_rng(1).random((len(pieces), 2))
    value = dict(zip(pieces.texts, chances))

    def total(word):
        if not word:
            return np.ones(2)
        return sum((value[word[:k]] * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in value), np.zeros(2))

    words = [b"a", b"abab", b"ba", b"aabab", b"abababababababb"]
    assert np.allclose(np.exp(Lattice(words, pieces).log_chances(chances)), [total(w) for w in words])
    # Expected lengths of the pieces used add up to the word.
    used = Lattice([b"abab"], pieces).expected(chances[:, 0], np.ones(1))
    assert np.isclose(used @ [len(p) for p in pieces.texts], 4)


def test_held_out_texts_and_odd_ones(spark):
    chance = random.Random(4)
    parts = {"xa": ["ka", "mi", "to", "ru"], "xb": ["sch", "ung", "er", "pf"], "xc": ["é", "eau", "ou", "ç"]}
    rows = [(i, " ".join("".join(chance.choices(parts[lang], k=3)) for _ in range(chance.randint(3, 40))), lang, 0.5)
            for i, lang in enumerate(random.Random(1).choices(list(parts), k=240))]
    rows += [(900, None, "xa", 0.1), (901, "", None, 0.1), (902, "12 34 !?", "xb", 0.1), (903, "kamito " * 9, None, None)]
    found = {r["doc_id"]: r for r in learn_and_identify(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang, _ in rows[:240])
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "xa"]
    assert found[900]["score"] == 0 and 0 < found[903]["score"] <= 1


def test_no_labels(spark):
    rows = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r["lang_pred"] for r in learn_and_identify(rows).collect()] == ["und"]


def test_vocabulary_is_whole():
    """Every byte and every piece has a key of its own, long pieces included."""
    pieces = read_pieces(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    assert {bytes([b]) for b in range(256)} <= set(pieces.texts)
    assert len(np.unique(pieces.keys)) == len(pieces) and pieces.longest > 8
