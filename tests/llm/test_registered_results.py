"""Columns, types and laws of the corpus jobs over whole tables."""

from __future__ import annotations

from vinyard.llm.repeats import deduplicated_documents
from vinyard.llm.sharding import shard_documents


def test_shards_of_all_documents(spark, odd_dir):
    found = shard_documents(spark, odd_dir)
    assert found.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"),
                            ("shard", "int"), ("slot", "bigint"), ("grown_shard", "int")]
    sizes, slots = {}, {}
    for r in found.collect():
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(sizes) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_text_without_repeats_is_what_the_digest_covers(spark, odd_dir):
    found = deduplicated_documents(spark, odd_dir)
    assert found.columns[:5] == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    whole = found.selectExpr("kept_sha256 = sha2(text, 256) AS same", "n_spans", "octet_length(text) + n_removed <= n_bytes AS fits").collect()
    # A digest covers broken characters at a cut too, which the text leaves out.
    assert all(r["same"] or r["n_spans"] for r in whole) and all(r["fits"] for r in whole)
    assert sum(r["same"] and r["n_spans"] > 0 for r in whole) > 0
