"""Main text of web pages, with each site's template taken out.

Pages of a site share menus, footers and notices. Every element is hashed as it
stands in the page; Spark counts in how many different pages of a host each
hash occurs, and elements that recur on many of them are template and are
deleted with all they hold. Inside an article only elements that hold others
are judged so: an ordinary paragraph stays, however often it is quoted. Elements that name
themselves as something other than the article (navigation, advert, form,
comments) go as well, also where they do not recur.

An article may itself stand on many pages, whole or slightly edited. Articles
with the same title and main heading therefore count as one page for the
elements inside them, so copies do not make each other's text a template.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard.llm.corpus import corpus_table, keep
from vinyard.sources.tables import StageStore

#: An element is template when it occurs on so many different pages of a host.
TEMPLATE_PAGES = 10

ARTICLE = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is no markup or never shown as text.
RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
    "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that can be template inside an article: those that hold others.
CONTAINERS = {"aside", "center", "details", "div", "fieldset", "footer", "form", "header", "menu", "nav", "section"}
#: Elements open at one time; deeper ones are read as part of the last, as in browsers.
MOST_NESTED = 512
#: Elements that are not part of an article, wherever they stand.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
#: Words in class, id or role that say the same of any element.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "search", "share", "sidebar", "social", "sponsored", "subscribe",
}
#: Elements that end when another one of the group opens beside them.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)", re.I)
_HOST = re.compile(r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)")


def url_host(url: str | None) -> str:
    found = _HOST.match(url or "")
    return found[1].lower() if found else ""


def _set_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if not attributes:
        return False
    names = {w for value in _NAMED.findall(attributes) for w in re.split(r"[^a-z]+", value.lower())}
    return bool(names & ASIDE_WORDS) and tag not in ("body", "html") or bool(_HIDDEN.search(attributes))


def _start(markup: str) -> xxhash.xxh3_64:
    return xxhash.xxh3_64(markup.encode())


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def page_blocks(page: str | None) -> tuple[list[tuple[str, list[int]]], list[tuple[int, int]]]:
    """The blocks of the page's articles, or all blocks where it marks none, each
    with the hashes of the elements around it; and for every element its hash
    and a key of what it stands in: the article if it is inside one, or the page."""
    page = page or ""
    #: text, hashes of the elements around it, in an article
    blocks: list[tuple[str, list[int], bool]] = []
    #: hash, in an article
    hashes: set[tuple[int, bool]] = set()
    title = heading = ""
    #: tag, hash of what it holds, set aside, in an article, first own block, holds an article
    stack: list[list] = [["", _start(""), False, False, 0, False]]
    text: list[str] = []

    def flush() -> None:
        nonlocal heading
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if block:
                blocks.append((block, [], stack[-1][3]))
                if not heading and stack[-1][3] and any(s[0] == "h1" for s in stack):
                    heading = block

    def close(depth: int) -> None:
        while len(stack) > depth:
            tag, held, _, in_article, first, holds = stack.pop()
            # An element's hash is made of its own markup and text and its children's hashes.
            value = held.intdigest() >> 1
            stack[-1][1].update(value.to_bytes(8))
            if holds:
                stack[-1][5] = True
            elif tag in (CONTAINERS if in_article else BLOCKS) and tag not in ("html", "body", "head"):
                hashes.add((value, in_article))
                for _, around, _ in blocks[first:]:
                    around.append(value)

    def find(tags: set[str], stop: set[str]) -> int:
        """Depth of the innermost open element among ``tags``, 0 if none before ``stop``."""
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in tags:
                return depth
            if stack[depth][0] in stop:
                return 0
        return 0

    at = deeper = 0
    while True:
        found = _TAG.search(page, at)
        piece = page[at:found.start() if found else len(page)]
        stack[-1][1].update(piece.encode())
        if not stack[-1][2]:
            text.append(piece)
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in RAW:
            if not found[1] and not found[3].endswith("/"):
                end = re.compile(rf"</{tag}[^>]*>", re.I).search(page, at)
                if tag == "title" and not title:
                    title = page[at:end.start() if end else len(page)]
                at = end.end() if end else len(page)
            continue
        if tag in VOID:
            flush() if tag == "hr" else text.append(" ") if tag == "br" and not stack[-1][2] else None
            continue
        if tag in BLOCKS:
            flush()
        if found[1]:
            if deeper:
                deeper -= 1
            elif depth := find({tag}, set()):
                close(depth)
            continue
        if tag in BLOCKS and (depth := find({"p"}, BLOCKS - {"p"})):
            close(depth)
        if tag in _SIBLINGS and (depth := find(*_SIBLINGS[tag])):
            close(depth)
        if len(stack) > MOST_NESTED:
            deeper += 1
            continue
        aside, in_article = stack[-1][2], stack[-1][3]
        stack.append([tag, _start(found[0]), aside or _set_aside(tag, found[3], in_article),
                      in_article or tag in ARTICLE and not aside, len(blocks), tag in ARTICLE])
    flush()
    close(1)
    article = [(t, around) for t, around, inside in blocks if inside]
    whole = _digest(page)
    own = _digest(f"{title}\n{heading}" if heading else "\n".join(t for t, _ in article))
    return article or [(t, around) for t, around, _ in blocks], [(h, own if inside else whole) for h, inside in sorted(hashes)]


def extract_text(pages: DataFrame, store: StageStore, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Add ``text`` to pages (page_id, url, html): the blocks of the article, or
    of the page where no element is marked as one, without the site's template.

    Null or empty html gives an empty text; repeated rows are kept, and equal
    pages of a host count once when elements are counted; pages without a
    host are judged together.
    """
    schema = ("page_id long, url string, host string, page long, "
              "blocks array<struct<text string, around array<long>>>, elements array<struct<hash long, within long>>")
    blocks = pa.list_(pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64()))]))
    elements = pa.list_(pa.struct([("hash", pa.int64()), ("within", pa.int64())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                source = part["html"].to_pylist()
                found = [page_blocks(p) for p in source]
                yield pa.RecordBatch.from_arrays([
                    part["page_id"], part["url"], pa.array(map(url_host, part["url"].to_pylist()), pa.string()),
                    pa.array([_digest(p or "") for p in source], pa.int64()),
                    pa.array([[{"text": t, "around": h} for t, h in b] for b, _ in found], blocks),
                    pa.array([[{"hash": h, "within": w} for h, w in e] for _, e in found], elements),
                ], names=["page_id", "url", "host", "page", "blocks", "elements"])

    parsed = keep(store, "parsed", pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(parse, schema))
    different = parsed.select("host", "page", "elements").dropDuplicates(["host", "page"])
    seen = different.select("host", F.inline("elements")).distinct().groupBy("host", "hash").agg(F.count("*").alias("n"))
    recurring = seen.filter(F.col("n") >= template_pages).select("host", "hash")
    # Only pages whose text lies in recurring elements need to meet these. They are
    # written first, so that Spark sees how few they are before it moves the texts.
    around = F.array_distinct(F.flatten("blocks.around"))
    template = keep(store, "template", parsed.select("host", "page", F.explode(around).alias("hash")).distinct().join(
        recurring, ["host", "hash"]).groupBy("host", "page").agg(F.collect_set("hash").alias("template")))
    kept = F.filter("blocks", lambda b: ~F.arrays_overlap(b["around"], F.coalesce("template", F.array().cast("array<long>"))))
    return parsed.join(template, ["host", "page"], "left").select(
        "page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = corpus_table(spark, sf_dir, "pages", "page_id", "url", "html")
    return extract_text(pages, StageStore(spark)).withColumn("n_chars", F.length("text").cast("long"))
