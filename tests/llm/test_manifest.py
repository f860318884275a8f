"""Manifest and proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from vinyard.llm import manifest as M
from vinyard.sources.tables import StageStore


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """(root, siblings of each leaf, from the leaf up)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = nodes[k // 3 * 3:k // 3 * 3 + 3]
            paths[leaf] += run[:k % 3] + run[k % 3 + 1:]
        nodes = [sha(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
        at = [k // 3 for k in at]
    return nodes[0], paths


def expected(rows):
    """{(doc_id, leaf): (subroot, root, digest of the siblings)}"""
    def leaf(row):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf(row)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([d for _, d in sorted(groups[s], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))]) for s in order}
    root, above = tree([built[s][0] for s in order])
    out = {}
    for k, s in enumerate(order):
        members = sorted(groups[s], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        for (doc_id, own), path in zip(members, built[s][1]):
            out.setdefault((doc_id, own), set()).add((built[s][0], root, sha(*path, *above[k])))
    return out


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "PAGE_LEVELS", levels)
    monkeypatch.setattr(M, "PAGE", 3 ** levels)
    rows = [(i, "a", "en", i, f"Text\n{i}") for i in range(40)] + [(100 + i, "é", None, None, None) for i in range(10)]
    rows += [(200, None, "de", 1, ""), (201, "", "de", 1, "x"), (202, "b", "fr", 2, "ü\n"), (202, "b", "fr", 2, "ü\n"), (None, "b", None, 0, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(6)
    leaves = docs.select("doc_id", "source", M.record_digest(*M.FIELDS).alias("leaf"), F.lit(1).alias("place"),
                         M.record_digest("doc_id", "source", "lang", "n_chars", F.regexp_replace("text", "\n", "")).alias("copy"))
    proofs = M.prove_records(leaves, StageStore(spark)).withColumns({
        "siblings": M.proof_digest(), "same": M.folded_root("leaf"), "changed": M.folded_root("copy")})
    got, want = proofs.collect(), expected(rows)
    assert len(got) == len(rows)
    assert {r["doc_id"] for r in got} == {r[0] for r in rows}
    for r in got:
        assert (r["subroot"], r["root"], r["siblings"]) in want[r["doc_id"], r["leaf"]]
        assert r["same"] == r["root"] and (r["changed"] == r["root"]) == (r["copy"] == r["leaf"])


def test_one_record_and_none(spark):
    one = spark.createDataFrame([("s", 1, "ab")], "source string, doc_id long, leaf string")
    assert [tuple(r) for r in M.prove_records(one, StageStore(spark)).collect()] == [("s", 1, "ab", "ab", "ab", [])]
    assert M.prove_records(one.limit(0), StageStore(spark)).collect() == []
