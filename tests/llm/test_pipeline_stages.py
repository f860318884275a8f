"""Stages of the corpus pipeline keep documents with missing or shared ids.

The documents are made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


def _text(seed: int, words: int = 60) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghij", k=6)) for _ in range(words))


def test_one_document_of_each_group_stays_whatever_its_id(spark, data_root):
    near = _text(1) + " end"
    rows = [(1, _text(1)), (2, near), (None, _text(2)), (None, _text(3)), (7, _text(4)), (7, _text(5)), (8, None), (9, ""), (10, "�x"), (10, "�x")]
    docs = spark.createDataFrame([(i, t, "en", None, 0, "k") for i, t in rows], SCHEMA)
    kept = P.one_of_near_copies(spark, docs, data_root)
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    first = [x for x in found if x[1] in (_text(1), near)]
    assert len(first) == 1
    assert [x for x in found if x not in first] == sorted(rows[2:9], key=str)


def test_repeats_go_and_other_characters_stay(spark, data_root):
    shared = _text(9, 70)
    rows = [(1, f"� é {shared} ü �"), (None, f"Ä {shared} Ж"), (3, "short �"), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "k") for i, t in rows], SCHEMA)
    found = {r["doc_id"]: (r["text"] and r["text"].split(), r["n_chars"]) for r in P.without_repeats(spark, docs, data_root).collect()}
    assert {k: v[0] for k, v in found.items()} == {1: ["�", "é", "ü", "�"], None: ["Ä", "Ж"], 3: ["short", "�"], 4: None}


def test_only_documents_with_an_item_go(spark, tmp_path):
    item = _text(11, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"{_text(12)} {item}"), (None, _text(13)), (5, f"{item} {_text(14)}"), (5, _text(15)), (6, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "k") for i, t in rows], SCHEMA)
    found = P.without_benchmarks(spark, docs, str(tmp_path)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in found if r["text"]) == sorted([("None", _text(13)), ("5", _text(15))])
    assert len(found) == 3


def test_languages_are_named_and_texts_without_letters_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (None, "12 34", None, None, 5)], docs.schema)
    kept = P.known_languages(spark, docs.union(odd), data_root)
    assert kept.columns == docs.columns
    assert kept.filter("doc_id IS NULL OR doc_id < 0 OR lang IS NULL").count() == 0
    assert kept.count() > 0.9 * docs.count()
