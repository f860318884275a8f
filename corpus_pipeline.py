"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns what the next one gets; all but the last return
documents with unchanged columns. ``run`` writes every stage as Parquet and
reads it back, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard.llm.corpus import corpus_table
from vinyard.llm.decontaminate import find_items
from vinyard.llm.jaccard_join import linked_documents
from vinyard.llm.language_id import UNKNOWN, learn_and_identify
from vinyard.llm.packing import pack_texts
from vinyard.llm.repeats import remove_repeats
from vinyard.session import table_path
from vinyard.sources.tables import StageStore

#: A repeated passage goes from so many bytes on, or from so many words.
PASSAGE_BYTES = 256
PASSAGE_WORDS = 51


def _set_apart(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and all others in one, where no new name clashes with theirs."""
    return docs.select(*columns, F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))


def _documents(rows: DataFrame, docs: DataFrame, **new) -> DataFrame:
    """Rows of ``_set_apart`` as documents again, some columns renewed."""
    own = {c: F.col(c) if c == "text" else F.col("rest")[c] for c in docs.columns}
    return rows.select(*[new.get(c, value).alias(c) for c, value in own.items()])


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language that the labels know, and name it.
    Null texts and texts without a letter have none and go."""
    found = learn_and_identify(_set_apart(docs, "doc_id", "text", "lang"))
    return _documents(found.filter(F.col("lang_pred") != UNKNOWN), docs, lang=F.col("lang_pred"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 %.

    Documents are told apart by id and text, so a missing or shared id loses
    none; of repeated rows one stays, and each text without words stays.
    """
    key = F.xxhash64("doc_id", "text")
    linked = linked_documents(docs.select(key.alias("doc_id"), "text"), StageStore(spark), percent=80, size=5)
    kept = linked.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key")).distinct()
    keyed = docs.select(key.alias("key"), F.struct(*docs.columns).alias("own"))
    return keyed.dropDuplicates(["key"]).join(kept, "key", "left_semi").select("own.*")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out that occur more than once; a character cut apart goes
    whole. A null text stays null, and repeated rows empty each other."""
    found = remove_repeats(_set_apart(docs, "doc_id", "text"), StageStore(spark), PASSAGE_BYTES, PASSAGE_WORDS)
    text = F.when(F.col("n_spans") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _documents(found, docs, text=text, n_chars=F.length(text).cast("long"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; a missing or shared id
    costs no other document its place."""
    items = corpus_table(spark, sf_dir, "benchmark", "item_id", "text")
    key = F.xxhash64("doc_id", "text")
    hits = find_items(docs.select(key.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("key")).distinct()
    return docs.select(key.alias("key"), F.struct(*docs.columns).alias("own")).join(hits, "key", "left_anti").select("own.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack_texts(spark, docs)


STAGES = [
    ("known_languages", known_languages),
    ("one_of_near_copies", one_of_near_copies),
    ("without_repeats", without_repeats),
    ("without_benchmarks", without_benchmarks),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    store = StageStore(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store.save(name, stage(spark, docs, sf_dir))
    return docs
