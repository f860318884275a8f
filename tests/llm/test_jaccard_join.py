"""Links equal those of comparing all pairs."""

import random
import re

import numpy as np
import pytest

from vinyard.llm.jaccard_join import compared_chunks, first_parts, linked_documents
from vinyard.sources.tables import StageStore


def _sets(texts, size):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        yield {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _components(sets, percent):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return [min(k for k, r in enumerate(root) if r == own) for own in root]


def _texts(seed):
    """Invented words: families of edited copies, a line that many texts share, odd ones."""
    chance = random.Random(seed)
    line = "this line stands in very many of the texts here"
    texts = [None, "", " \n\t", "one", "ONE", "one two", "Two one", "É x", "é x", "a a a a a a a a", "a a a a"]
    for _ in range(25):
        base = [f"w{chance.randint(0, 400)}" for _ in range(chance.choice([4, 12, 40, 150]))]
        for _ in range(chance.choice([1, 1, 3, 9])):
            words = list(base)
            for _ in range(chance.randint(0, max(1, len(words) // 25))):
                words[chance.randrange(len(words))] = f"x{chance.randint(0, 10**6)}"
            texts.append((line + "\n") * chance.randint(0, 1) + " ".join(words))
    return texts


@pytest.mark.parametrize(("size", "percent", "seed"), [(3, 90, 1), (5, 80, 2)])
def test_same_as_comparing_all_pairs(spark, size, percent, seed):
    texts = _texts(seed)
    docs = spark.createDataFrame([(i, t, 7, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_shingles int, family int")
    rows = sorted(linked_documents(docs.repartition(3), StageStore(spark), percent, size).collect())
    sets = list(_sets(texts, size))
    assert [r["n_shingles"] for r in rows] == [len(s) for s in sets]
    assert [r["component_id"] for r in rows] == _components(sets, percent)


def test_large_families_are_compared_in_chunks(spark):
    texts = _texts(3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(linked_documents(docs, StageStore(spark), 80, 3, chunk_shingles=200).collect())
    assert [r["component_id"] for r in rows] == _components(list(_sets(texts, 3)), 80)


def test_no_task_holds_a_large_family(spark):
    sizes = [100 + i % 40 for i in range(3000)]
    sets = spark.createDataFrame([(i * 7919, 1, n) for i, n in enumerate(sizes)], "set_id long, family long, n_shingles long")
    held, together = {}, set()
    for r in compared_chunks(sets, StageStore(spark), 90, 20_000).collect():
        for task in r["tasks"]:
            held[task] = held.get(task, 0) + r["n_shingles"]
            together.add((task, r["n_shingles"]))
    assert max(held.values()) < 60_000 < sum(sizes)
    tasks = {n: {t for t, m in together if m == n} for n in set(sizes)}
    assert all(tasks[a] & tasks[b] for a in tasks for b in tasks if a <= b and 100 * a >= 90 * b)


@pytest.mark.parametrize("percent", [50, 80, 90, 97])
def test_sets_that_link_share_a_part(percent):
    chance = np.random.default_rng(percent)
    linked = 0
    for _ in range(1500):
        a = np.unique(chance.integers(0, 2**64 - 1, chance.integers(2, 300), dtype=np.uint64))
        changed = chance.integers(0, len(a) * (100 - percent) // 100 + 1)
        new = chance.integers(0, 2**64 - 1, chance.integers(0, changed + 1), dtype=np.uint64)
        b = np.unique(np.concatenate([chance.permutation(a)[changed:], new]))
        if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
            linked += 1
            assert len(np.intersect1d(first_parts(a, percent), first_parts(b, percent)))
    assert linked > 500


def test_texts_with_a_few_common_phrases_form_no_family(spark):
    chance = random.Random(4)
    texts = [" ".join(f"w{chance.randint(0, 40)}" for _ in range(120)) for _ in range(1000)]
    store = StageStore(spark)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert linked_documents(docs, store).filter("doc_id != component_id").count() == 0
    assert spark.read.parquet(store.path("placed")).count() < 20


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert linked_documents(docs, StageStore(spark)).count() == 0


@pytest.mark.parametrize("percent, share", [(80, 0.45), (90, 0.18)])
def test_index_is_small_beside_the_sets(percent, share):
    chance = np.random.default_rng(percent)
    sets = [np.unique(chance.integers(0, 2**64 - 1, n, dtype=np.uint64)) for n in range(100, 1500, 7)]
    assert sum(len(first_parts(s, percent)) for s in sets) < share * sum(map(len, sets))
