"""Secrets, page text and shards on small rows made up for the tests, odd ones among them."""

from __future__ import annotations

from corpus_pipeline import keep_languages
from storeledger.llm.html_text import extract_text, main_text, match, parse
from storeledger.llm.secret_scan import base_findings, link_parts, weak_candidates
from storeledger.llm.sharding import assign_shards

from .texts import SCHEMA, made_up_docs


def test_secrets():
    # made-up credentials
    text = 'x password = "abc123" secret=short AKIA' + "A1" * 8 + " user: someone " + "0f" * 12
    assert [(k, text[s:e]) for k, s, e in base_findings(text)] == [
        ("assign", 'password = "abc123'), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 12)]
    assert base_findings("token=abc") == [] and base_findings("") == []
    linked = link_parts(base_findings(text), weak_candidates(text, base_findings(text)), 200)
    assert "user" in {k for k, *_ in linked} and all(x[4] for x in linked)
    alone = "user: someone"
    assert link_parts([], weak_candidates(alone, []), 200) == []


def test_user_after_a_long_secret():
    # made-up credentials
    text = "token=" + "a1.b2-" * 100 + " user: someone"
    base = base_findings(text)
    assert [(kind, linked) for kind, *_, linked in link_parts(base, weak_candidates(text, base), 200)] == [("assign", True), ("user", True)]
    far = text.replace(" user", " " * 202 + "user")
    assert [(kind, linked) for kind, *_, linked in link_parts(base, weak_candidates(far, base), 200)] == [("assign", False)]


def test_page_text():
    page = "<nav>menu</nav><article><h1>A &amp; B</h1><p>one<br>two  <b>th</b>ree<p>four<form>x</form></article><footer>f</footer>"
    assert main_text(parse(page)) == "A & B one two three four"
    assert main_text(parse("")) == "" and main_text(parse("<p>open")) == "open"


def test_names_of_page_elements():
    body = '<body class="single has-sidebar"><div class="ad">buy</div>'
    assert main_text(parse(body + '<div class="elementor-widget elementor-widget-text-editor"><p>text</div></body>')) == "text"
    assert main_text(parse(body + '<div class="main-menu">menu</div><div class="ads"><article class="comments">text</article></div></body>')) == "text"


def test_what_is_not_the_article():
    # made-up page parts
    story = "<article><h1>News</h1><p>It rained.</p>{}<p>Then it stopped.</p></article>"
    for extra in ('<div class="sidebar">Links</div>', '<div class="notice">We use cookies</div>', '<div class="ad-slot">Buy</div>',
                  '<section class="comments"><article class="comment">First!</article></section>', "<article><h2>Other story</h2></article>"):
        assert main_text(parse(story.format(extra))) == "News It rained. Then it stopped."
        assert main_text(parse("<main>" + story.format("") + extra + "</main>")) == "News It rained. Then it stopped."
    assert main_text(parse("<article><div>" + story.format("") + "</div></article>")) == "News It rained. Then it stopped."


def test_template_of_a_small_host(spark):
    rows = [(f"http://small.example/{i}", f"<div>Home Shop</div><div><h2>Today</h2><p>news {i}</div>") for i in range(2)]
    got = extract_text(spark.createDataFrame([*rows, ("http://alone.example/", rows[0][1])], "url string, html string")).collect()
    assert [r["text"] for r in sorted(got)] == ["Home Shop Today news 0", "Today news 0", "Today news 1"]


def test_constant_lines_within_the_article():
    post = "<h2>Needed</h2><ul><li>{0} eggs</ul><h2>Steps</h2><p>beat {0}<p>Wait.<p>bake {0}"
    slots = f"<body><div>Home</div><h1>Shop</h1><div>{post}</div><div>Imprint</div></body>"
    pairs: list = []
    match(parse(slots.format(1)), parse(slots.format(2)), "", pairs)
    constants = frozenset(f"{path}\n{a}" for path, a, b in pairs if a == b)
    whole = "Needed 3 eggs Steps beat 3 Wait. bake 3"
    assert main_text(parse(slots.format(3)), constants) == whole
    marked = f"<body><div>Home</div><article>{post}</article></body>"
    match(parse(marked.format(1)), parse(marked.format(2)), "", pairs)
    constants = frozenset(f"{path}\n{a}" for path, a, b in pairs if a == b)
    assert main_text(parse(marked.format(3)), constants) == whole


def test_template_tells_the_article_from_a_repeated_one(spark):
    # made-up pages that all carry the same long notice as an article
    page = "<body><article><h2>About us</h2><p>{}</article><article><h1>News</h1><p>It rained {} times.</article></body>"
    rows = [(f"http://a.example/{i}", page.format("We sell umbrellas. " * 9, i)) for i in range(6)]
    got = extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r["text"] for r in got) == [f"News It rained {i} times." for i in range(6)]


def test_template_larger_than_the_articles(spark):
    page = "<style>{0}</style><body><div>{1}</div><div><p>news {2}</div></body>"
    rows = [(f"http://a.example/{i}", page.format("p{margin:0}" * 50, "Home Shop Contact " * 20, i)) for i in range(12)]
    got = extract_text(spark.createDataFrame(rows, "url string, html string").coalesce(1)).collect()
    assert {r["url"]: r["text"] for r in got} == {url: f"news {i}" for i, (url, _) in enumerate(rows)}


def test_template_of_scattered_pages(spark):
    rows = [(f"http://{host}.example/{i}", f"<div>Home of {host}</div><div><p>news {i}</div>") for i in range(12) for host in "ab"]
    pages = spark.createDataFrame(rows + rows[:2] * 5, "url string, html string")
    for parts in (1, 24):
        got = extract_text(pages.repartition(parts)).collect()
        assert sorted((r["url"], r["text"]) for r in got) == sorted((url, "news " + url.split("/")[-1]) for url, _ in rows + rows[:2] * 5)


def test_shards_are_even_and_gapless(spark):
    rows = made_up_docs(3, 200)
    got = assign_shards(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert {r["doc_id"]: r["size"] for r in got} == {r[0]: len((r[1] or "").encode()) + 8 for r in rows}
    slots: dict = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in got)


def test_unlabelled_documents_stay(spark):
    texts = ["some words", "漢字", "12 + 3", " ", "", None]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r["doc_id"] for r in keep_languages(spark, docs, "").collect()) == [0, 1]
