"""Merkle manifest of a dataset: one digest for all documents, and short proofs for each.

Documents are leaves, ordered by id within their source. Every three
neighbours are hashed into their parent until one node a source is left, and
the sources' nodes are joined in the same way to the root. The tree is stored
as pages: a page holds the digests below one node, six levels deep, under that
node's own digest. Proofs are found from the root down: a request for a node
looks up its page by digest, the digits of a leaf's rank lead through it, and
the children passed by are the leaf's siblings. Segments of a path are found
top first and joined in reverse, so a proof reads from the leaf up.

Pages hold at most 729 digests, however many documents a source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinyard.llm.corpus import keep
from vinyard.sources.tables import StageStore

FANOUT = 3
#: Levels of the tree in one page.
PAGE_LEVELS = 6
PAGE = FANOUT ** PAGE_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Hex SHA-256 of texts written one after the other."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: str | Column) -> Column:
    """Digest of a record. Each value is written with its length in bytes, and
    null as ``-``, so that different records never read the same."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(nodes: DataFrame, order: list[str], store: StageStore, name: str) -> DataFrame:
    """Add ``at``, the position from 0 within ``tree``, and ``total``, the nodes of
    the tree. A large tree is sorted by several tasks."""
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = keep(store, name, rows.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    tree = Window.partitionBy("tree")
    runs = rows.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", "first", F.sum("n").over(tree).alias("total"),
        F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return rows.withColumn("part", part).join(runs, ["tree", "part"]).select(
        *nodes.columns, (F.col("before") + F.col("place") - F.col("first")).alias("at"), "total")


def _parents(level: Column) -> Column:
    firsts = F.sequence(F.lit(1), F.size(level), F.lit(FANOUT))
    return F.transform(firsts, lambda k: F.sha2(F.array_join(F.slice(level, k, FANOUT), ""), 256))


def _build(nodes: DataFrame, store: StageStore, name: str) -> list[DataFrame]:
    """Pages from the leaves up: (tree, page, digest, levels, members). The last
    table has one page for each tree. ``nodes``: tree, at, total, digest, of."""
    tables, most = [], nodes.agg(F.max("total")).first()[0] or 0
    while True:
        page = F.floor(F.col("at") / PAGE)
        members = nodes.groupBy("tree", "total", page.alias("page")).agg(
            F.array_sort(F.collect_list(F.struct("at", "digest", "of"))).alias("members"))
        # A level is followed by its parents while the tree has more than one node there.
        levels = F.aggregate(
            F.sequence(F.lit(0), F.lit(PAGE_LEVELS - 1)), F.array(F.col("members.digest")),
            lambda built, k: F.when(F.col("total") > F.pow(F.lit(FANOUT), k), F.concat(
                built, F.array(_parents(F.element_at(built, -1))))).otherwise(built))
        pages = keep(store, f"{name}-{len(tables)}", members.withColumn("levels", levels).select(
            "tree", "page", "total", F.element_at("levels", -1)[0].alias("digest"), "levels", "members"))
        tables.append(pages)
        if most <= PAGE:
            return tables
        most = -(-most // PAGE)
        nodes = pages.select("tree", F.col("page").alias("at"), F.ceil(F.col("total") / PAGE).alias("total"), "digest",
                             F.lit(None).alias("of"))


def _descend(requests: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Follow requests (tree, digest, proof, and columns to keep) for trees down to
    their leaves: one row a leaf, with its columns ``of`` and its proof."""
    kept = [c for c in requests.columns if c not in ("tree", "digest", "proof")]
    requests = requests.withColumn("page", F.lit(0).cast("long"))

    def siblings(k: Column) -> Column:
        """Others in the runs that lead from member k of the page to its top."""
        def run(level: Column) -> Column:
            at = F.floor(k / F.pow(F.lit(FANOUT), level)).cast("int")
            digits = at % FANOUT
            below = F.get(F.col("levels"), level)
            return F.struct(F.array_join(F.slice(below, at - digits + 1, digits), "").alias("left"),
                            F.array_join(F.slice(below, at + 2, FANOUT - 1 - digits), "").alias("right"))
        return F.transform(F.slice(F.sequence(F.lit(0), F.lit(PAGE_LEVELS)), 1, F.size("levels") - 1), run)

    for pages in reversed(tables):
        found = requests.join(pages.select("tree", "page", "digest", "levels", "members"), ["tree", "page", "digest"])
        leaves = F.transform("members", lambda m, k: F.struct(
            m["at"].alias("page"), m["digest"].alias("digest"), m["of"].alias("of"), F.concat(siblings(k), F.col("proof")).alias("proof")))
        requests = found.select("tree", *kept, F.inline(leaves))
    return requests


def prove_records(records: DataFrame, store: StageStore) -> DataFrame:
    """Add ``subroot`` (of the source), ``root`` and ``proof`` to records (source,
    doc_id, leaf, and any others, which are kept).

    ``proof`` holds, from the leaf up, the siblings to the left and right of
    each node on the way to the root. Sources are ordered as bytes, a null one
    first; records by doc_id (null first), then leaf, so repeated records are
    leaves of their own. An empty table gives an empty result.
    """
    # Null becomes the empty text, and goes before the empty source.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    nodes = records.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct(*records.columns).alias("of"))
    leaves = _numbered(nodes, ["doc_id", "digest"], store, "leaves")
    sources = _build(leaves, store, "source_pages")
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    top = _build(_numbered(subroots, ["of"], store, "subroots"), store, "root_pages")
    none = F.array().cast("array<struct<left string, right string>>")
    to_sources = _descend(top[-1].select("tree", "digest", F.col("digest").alias("root"), none.alias("proof")), top)
    requests = to_sources.select(F.col("of").alias("tree"), "digest", F.col("digest").alias("subroot"), "root", "proof")
    return _descend(requests, sources).select("of.*", "subroot", "root", "proof")


def proof_digest(proof: str = "proof") -> Column:
    """Digest of all siblings of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: str, proof: str = "proof") -> Column:
    """The root that a leaf and its siblings give; it differs from the manifest's
    where the record was changed."""
    return F.aggregate(proof, F.col(leaf), lambda h, s: digest(s["left"], h, s["right"]))
