"""Page text, quality, decontamination and vector search on small made-up rows."""

import random

import numpy as np

from vinyard.llm.decontaminate import ItemIndex, find_items
from vinyard.llm.html_text import extract_text
from vinyard.llm.quality import fit_quality, text_measures
from vinyard.llm.vector_search import nearest_vectors
from vinyard.sources.tables import StageStore


def test_page_text(spark):
    notice = "<div><p>Opening hours</p></div>"
    pages = [(i, "http://a.example/" + str(i), f"<body>{notice}<div><p>Story {i}</p></div></body>") for i in range(12)]
    pages += [
        (20, "http://b.example/", f"<body>{notice}<p>Only here</body>"),
        (21, "http://b.example/", "<nav>Menu</nav><article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>four"
                                  "<script>var t='</p>';</script><div class='comments'>first!</div></article><footer>f</footer>"),
        (22, None, None), (23, "no url", ""),
    ]
    found = {r["page_id"]: r["text"] for r in extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string"), StageStore(spark)).collect()}
    assert found == {i: f"Story {i}" for i in range(12)} | {
        20: "Opening hours\nOnly here", 21: "A & B\none two three\nfour", 22: "", 23: ""}


def test_notice_inside_articles_is_template_and_copied_articles_are_not(spark):
    notice = "<div class='x7'><p>Read our app</p></div>"
    pages = [(i, f"http://a.example/{i}", f"<article>{notice}<p>Story {i}</p></article>") for i in range(12)]
    # One article on many pages, as it is and with its end edited.
    pages += [(20 + i, f"http://b.example/{i}", f"<p>{i}</p><article><h1>Flood</h1><p>Water rose.</p></article>") for i in range(12)]
    pages += [(40 + i, f"http://b.example/e{i}", f"<article><h1>Flood</h1><p>Water rose.</p><p>Edit {i}</p></article>") for i in range(12)]
    found = {r["page_id"]: r["text"] for r in extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string"), StageStore(spark)).collect()}
    assert found == {i: f"Story {i}" for i in range(12)} | {20 + i: "Flood\nWater rose." for i in range(12)} | {
        40 + i: f"Flood\nWater rose.\nEdit {i}" for i in range(12)}


def test_quoted_paragraph_stays_in_articles_and_deep_pages_are_quick(spark):
    pages = [(i, f"http://a.example/{i}", f"<article><p>Said before.</p><p>Story {i}</p></article>") for i in range(12)]
    pages.append((20, "http://b.example/", "<div>" * 60_000 + "<p>Deep</p> down" + "</div>" * 60_000 + "<p>End</p>"))
    found = {r["page_id"]: r["text"] for r in extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string"), StageStore(spark)).collect()}
    assert found == {i: f"Said before.\nStory {i}" for i in range(12)} | {20: "Deep\ndown\nEnd"}


def test_template_of_a_small_part_of_a_large_site(spark):
    menu = "<div><p>Section menu</p></div>"
    pages = [(i, f"http://a.example/{i}", f"<body>{menu if i < 10 else ''}<p>Story {i}</p></body>") for i in range(1100)]
    found = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"), StageStore(spark))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: f"Story {i}" for i in range(1100)}


def test_items_in_documents_equal_comparing_all(spark):
    chance = random.Random(2)
    text = lambda n: " ".join(f"w{chance.randint(0, 9999)}" for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([5, 9, 14, 25, 60, 90])] + [(6, None), (7, "too short"), (8, "")]
    docs = [(i, text(chance.choice([0, 3, 50, 900]))) for i in range(30)] + [(30, None)]
    docs += [(40 + i, f"{text(300)} {item.upper()} {text(700)}") for i, item in items[:6]]
    docs += [(50, items[5][1][:300]), (51, items[4][1].replace(" ", "\n"))]

    def shingles(t):
        words = (t or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    expected = {(d, i) for d, t in docs for i, s in items if shingles(s) and len(shingles(s) & shingles(t)) >= 0.8 * len(shingles(s))}
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected and len(expected) >= 7


def test_very_short_items_are_always_found():
    chance = random.Random(4)
    text = lambda n: " ".join(f"w{chance.randint(0, 9999)}" for _ in range(n))
    items = [text(5 + i % 8) for i in range(400)]
    found = ItemIndex(items).search([f"{text(200)} {item} {text(200)}" for item in items], 0.8)
    assert found == [(i, i, 1.0) for i in range(400)]


def test_quality_tells_unseen_junk_from_prose():
    chance = random.Random(5)
    word = lambda: "".join(chance.choices("aeinorst", k=chance.randint(2, 8)))
    prose = lambda: " ".join(word() for _ in range(chance.randint(20, 90))).capitalize() + "."
    junk = lambda: " ".join(word().upper() + "!!" for _ in range(chance.randint(20, 90)))
    measure = lambda texts: np.array([text_measures(t) for t in texts])
    unlabelled = [prose() if chance.random() < 0.7 else junk() for _ in range(600)]
    model = fit_quality(measure([prose() for _ in range(300)]), measure(unlabelled))
    assert 0.55 < model.prior < 0.85
    assert (model.score(measure([prose() for _ in range(100)])) >= 0.5).mean() > 0.95
    assert (model.score(measure([junk() for _ in range(100)])) < 0.5).mean() > 0.95
    assert 0 <= model.score(measure([None, ""]))[0] <= 1


def test_small_tables_are_searched_exactly(spark):
    chance = np.random.default_rng(0)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(chance.normal(size=(60, 8)))]
    rows += [(60 + i, rows[0][1]) for i in range(15)] + [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8), (93, [None] * 8), (94, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(vectors, vectors.filter("vec_id % 10 = 0"), StageStore(spark), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    usable = dict(rows[:75])
    assert found == {q: sorted((i for i in usable if i != q), key=lambda i: (np.sqrt(((np.array(usable[i]) - usable[q]) ** 2).sum()), i))[:10]
                     for q in usable if q % 10 == 0}
    assert nearest_vectors(vectors.limit(0), vectors.limit(0), StageStore(spark)).count() == 0
