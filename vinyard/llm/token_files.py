"""Token-id files: tokenized documents as Simple-8b words in Parquet rows.

A file row holds a run of documents in ascending id order: their ids and token
counts, the coded words, the first word of each block of 240 ids, and escaped
ids. Files of a dataset follow each other in document order, so a training job
can map any global token position to a file row and decode only its blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinyard.llm import simple8b
from vinyard.llm.corpus import corpus_table
from vinyard.llm.tokens import encoder, tokenizer_file
from vinyard.sources.tables import StageStore

END_ID = 0
#: Characters of text after which a file row is closed.
ROW_CHARS = 1_000_000

ROWS = ("part int, start long, doc_ids array<long>, counts array<int>, words binary, block_words binary, escapes binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize documents (doc_id, text), end each with ``end_id``, and write
    the ids in ascending order of doc_id."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, enc = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            doc_ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            size, first = 0, 0
            for k, text in enumerate(texts, 1):
                size += len(text or "")
                if size < ROW_CHARS and k < len(texts):
                    continue
                ids = enc.encode(texts[first:k])
                counts = [len(x) + 1 for x in ids]
                words, blocks, escapes = simple8b.encode(np.concatenate([x for each in ids for x in (each, end)]))
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "start": start, "doc_ids": doc_ids[first:k], "counts": counts,
                    "words": words.astype("<u8").tobytes(), "block_words": blocks.astype("<u4").tobytes(),
                    "escapes": escapes.astype("<u8").tobytes(),
                }], schema=schema)
                start += sum(counts)
                size, first = 0, k

    schema = pa.schema([
        ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
        ("words", pa.binary()), ("block_words", pa.binary()), ("escapes", pa.binary())])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(code, ROWS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids before it), n_tokens, ids_crc32."""
    rows = spark.read.schema(ROWS).parquet(path)
    ends = F.col("start") + F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("part").agg(F.max(ends).alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["escapes"], "<u8")).astype("<u4")
                counts = np.array(row["counts"], dtype=np.int64)
                ends = np.cumsum(counts)
                checks = [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(len(counts), row["part"], dtype=np.int32)),
                     pa.array(row["start"] + ends - counts), pa.array(counts), pa.array(checks, pa.int64())],
                    names=["doc_id", "part", "start", "n_tokens", "ids_crc32"])

    documents = rows.mapInArrow(read, "doc_id long, part int, start long, n_tokens long, ids_crc32 long")
    return documents.join(firsts, "part").select(
        "doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold.

    A null or empty text holds the end id alone; repeated rows follow each
    other; an empty table gives an empty result.
    """
    path = StageStore(spark).path("token_files")
    write_token_files(corpus_table(spark, sf_dir, "documents", "doc_id", "text"), path, tokenizer_file())
    return read_token_files(spark, path)
