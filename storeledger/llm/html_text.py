"""Main text of web pages by wrapper induction.

Pages of one host share a template. Two pages are compared by simple tree matching:
the largest set of node pairs that keeps order and ancestry. Matched nodes with the
same text belong to the template, those whose text varies are slots for content.
The pages of a host are brought together in groups of bounded size, and each is compared
with the one before it; the counts of all groups together decide what is constant.

A page's text is all of its ``article`` or ``main`` if it marks one; of several articles, the
one with the most text outside the template counts, and articles within it (comments, other
stories) don't. On other pages it is what stands in the content slots, with the constant headings and lines among it.
Menus, headers, footers, adverts, forms, scripts, styles and reader comments never
belong to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .steps import finish_step, release_shuffles

#: Elements whose text is never part of an article.
SKIPPED = frozenset("head script style noscript template iframe object svg canvas nav aside footer form button select textarea menu dialog".split())
#: Whole names (class, id or role) that mark something other than the article. A part of a longer name, such as
#: "has-sidebar", says nothing about the element; what else is not the article is up to the template of the host.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsored ad-slot ad-banner banner-ad adsbygoogle "
    "comment comments comment-list comments-area comments-section respond disqus_thread "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar side-bar complementary contentinfo "
    "notice cookie-notice cookie-banner cookie-consent newsletter".split())
#: Names that mark the article itself.
CONTENT_NAMES = frozenset("main main-content articlebody".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul br".split())
#: Elements that hold parts of a page, and those that belong to what follows them.
BOXES = frozenset("#page html body div section ul ol dl table".split())
LEADS = frozenset("h2 h3 h4 h5 h6 dt th td b strong label".split())
#: Elements that a following sibling of the listed kinds closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|/(?P<close>[a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)"""
    r"""|(?P<open>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_RAW = {tag: re.compile(rf"</{tag}[^>]*>", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "iframe")}
#: Least comparisons of two pages, and share of them with the same text, before a node counts as template.
LEAST_PAGES, LEAST_SHARE = 1, 0.8
#: Pages of one host that are compared in one task, about.
GROUP_PAGES = 500
_VOTES_HELD = 200_000
#: Templates of up to this many letters go to every executor; larger ones are joined by host.
BROADCAST_LETTERS = 16_000_000


class Node:
    """An element: its parts are texts and elements in page order."""

    __slots__ = ("tag", "key", "parts", "shape", "skipped", "aside", "content")

    def __init__(self, tag: str, names: str = ""):
        if tag in ("html", "body"):  # their names tell pages apart, not parts of a page
            names = ""
        words = {*names.split()} if names else set()
        self.tag, self.key = tag, f"{tag}.{names}" if names else tag
        self.parts: list = []
        self.shape = 0
        self.skipped = tag in SKIPPED
        self.content = tag in ("article", "main") or not words.isdisjoint(CONTENT_NAMES)
        self.aside = not self.content and not words.isdisjoint(ASIDE_NAMES)

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    def own_text(self) -> str:
        return " ".join("".join(p for p in self.parts if isinstance(p, str)).split())


def parse(page: str) -> Node:
    """Tree of a page; unclosed elements end with their parent, a tag cut off at the end is dropped."""
    root = Node("#page")
    stack, at = [root], 0
    while (found := _MARKUP.search(page, at)) is not None:
        if found.start() > at:
            stack[-1].parts.append(_decoded(page[at:found.start()]))
        at = found.end()
        if (tag := found["open"]) is not None:
            tag, attributes = tag.lower(), found["attributes"]
            names = " ".join(m[1].strip("\"'") for m in _NAMES.finditer(attributes)).lower() if len(attributes) > 6 else ""
            if tag in BLOCKS and tag != "br":
                _close_implied(stack, tag)
            node = Node(tag, names)
            stack[-1].parts.append(node)
            if tag in VOID:
                node.shape = hash(tag)
            else:
                stack.append(node)
                if tag in _RAW:
                    end = _RAW[tag].search(page, at)
                    node.parts.append(page[at:end.start() if end else len(page)])
                    at = end.end() if end else len(page)
                    _close(stack, len(stack) - 1)
        elif (tag := found["close"]) is not None:
            tag = tag.lower()
            for place in range(len(stack) - 1, 0, -1):
                if stack[place].tag == tag:
                    _close(stack, place)
                    break
    if at < len(page):
        stack[-1].parts.append(_decoded(page[at:]))
    _close(stack, 0)
    return root


def _decoded(text: str) -> str:
    return unescape(text) if "&" in text else text


def _close(stack: list[Node], at: int) -> None:
    for node in reversed(stack[at:]):
        node.shape = hash((node.key, *(c.shape for c in node.parts if isinstance(c, Node))))
    del stack[at:]


def _close_implied(stack: list[Node], tag: str) -> None:
    """Close the paragraph, list item or cell that a new block element ends."""
    for place in range(len(stack) - 1, 0, -1):
        own = stack[place].tag
        if own == "p" or tag in CLOSED_BY.get(own, ()):
            return _close(stack, place)
        if own in BLOCKS:
            return None


def match(a: Node, b: Node, path: str, found: list[tuple[str, str, str]]) -> None:
    """Simple tree matching of two elements with equal keys; adds (path, text in a, text in b) for each pair.

    Elements that never belong to an article are left out.
    """
    if a.skipped:
        return
    text, other = a.own_text(), b.own_text()
    path = f"{path}/{a.key}"
    if text or other:
        found.append((path, text, other))
    ours, theirs = a.children(), b.children()
    while ours and theirs and ours[0].shape == theirs[0].shape:
        match(ours.pop(0), theirs.pop(0), path, found)
    while ours and theirs and ours[-1].shape == theirs[-1].shape:
        match(ours.pop(), theirs.pop(), path, found)
    if not (ours and theirs):
        return
    sizes: dict = {}
    best = _table(ours, theirs, sizes)
    i, j = len(ours), len(theirs)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            match(ours[i], theirs[j], path, found)


def _table(ours: list[Node], theirs: list[Node], sizes: dict) -> list[list[int]]:
    best = [[0] * (len(theirs) + 1)]
    for i, a in enumerate(ours):
        row = [0]
        for j, b in enumerate(theirs):
            row.append(max(best[i][j] + _size(a, b, sizes), best[i][j + 1], row[j]))
        best.append(row)
    return best


def _size(a: Node, b: Node, sizes: dict) -> int:
    """Number of pairs in the largest matching of two elements."""
    if a.key != b.key:
        return 0
    if (known := sizes.get((a.shape, b.shape))) is None:
        ours, theirs = a.children(), b.children()
        known = sizes[a.shape, b.shape] = 1 + (_table(ours, theirs, sizes)[-1][-1] if ours and theirs else 0)
    return known


def host_of(url: str | None) -> str:
    """Host of an address in lower case; empty if there is none."""
    found = re.match(r"(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", url or "")
    return found[1].lower() if found else ""


def _hosts(urls: Column | str) -> Column:
    @F.pandas_udf("string")
    def hosts(urls: pd.Series) -> pd.Series:
        return urls.map(host_of, na_action=None)

    return hosts(urls)


def shared_hosts(pages: DataFrame) -> DataFrame:
    """``host`` and ``groups`` for every host with pages to compare, which are dealt to so many groups."""
    counts = pages.groupBy(_hosts("url").alias("host")).agg(F.count("*").alias("pages"))
    return (counts.where(F.col("pages") > LEAST_PAGES)
                  .select("host", F.ceil(F.col("pages") / GROUP_PAGES).cast("long").alias("groups")))


def learn_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The texts that stay the same from page to page of a host: ``host``, ``constants`` (path and text)."""
    release_shuffles(pages.sparkSession)

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int]] = set()
        for batch in batches:
            keep = []
            for i, key in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                if key not in seen:
                    seen.add(key)
                    keep.append(i)
            yield batch.take(pa.array(keep, pa.int64()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes: Counter = Counter()
        group, other, known = None, None, None

        def counted():
            keys = list(votes)
            return pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()), pa.array([votes[k] for k in keys], pa.int64())],
                ["host", "node", "n"])

        for batch in batches:
            for host, part, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3)):
                tree = parse(page.as_py())
                text = main_text(tree, every=True)
                if group == (host, part):
                    if text == known:
                        continue  # a copy of the same page shows nothing about the template
                    pairs: list = []
                    match(other, tree, "", pairs)
                    votes[host, None] += 1
                    votes.update({(host, f"{path}\n{a}") for path, a, b in pairs if a == b})
                    if len(votes) > _VOTES_HELD:
                        yield counted()
                        votes.clear()
                group, other, known = (host, part), tree, text
        yield counted()

    rows = pages.select(F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html")).where("html is not null")
    hosts = finish_step(shared_hosts(rows))
    if (hosts.agg(F.sum(F.length("host"))).first()[0] or 0) <= BROADCAST_LETTERS:
        hosts = F.broadcast(hosts)
    mark = F.xxhash64("html")
    dealt = (rows.select(_hosts("url").alias("host"), "html").join(hosts, "host")
                 .select("host", F.pmod(mark, F.col("groups")).alias("part"), mark.alias("mark"), "html")
                 .mapInArrow(once, "host string, part long, mark long, html string")
                 .repartition("host", "part").sortWithinPartitions("host", "part", "mark"))
    votes = dealt.mapInArrow(compare, "host string, node string, n long").groupBy("host", "node").agg(F.sum("n").alias("n"))
    votes = finish_step(votes)
    compared = votes.where("node is null").select("host", F.col("n").alias("pages"))
    return (votes.where("node is not null").join(compared, "host")
                 .where((F.col("pages") >= LEAST_PAGES) & (F.col("n") >= LEAST_SHARE * F.col("pages")))
                 .groupBy("host").agg(F.collect_list("node").alias("constants")))


def has_content(node: Node, asides: bool = True) -> bool:
    """Whether the article is marked in an element; without ``asides``, outside of elements marked as something else."""
    if node.skipped or (node.aside and not asides):
        return False
    return node.content or any(has_content(c, asides) for c in node.children())


def other_articles(tree: Node, asides: bool, constants: frozenset[str] = frozenset()) -> set[int]:
    """Elements (by ``id``) of articles other than the page's own, and those within it.

    Its own is the one with the most text that isn't template, or the longest if all are.
    """
    others: set[int] = set()

    def letters(node: Node, path: str, found: list[tuple[int, int, Node]]) -> tuple[int, int]:
        """Letters of an element that vary, and all, without the articles in it, which are added to ``found``."""
        if node.skipped or (node.aside and not asides):
            return 0, 0
        path = f"{path}/{node.key}"
        inner = found if node.tag != "article" else []
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        below = [letters(c, path, inner) for c in node.children()]
        varying = sum(v for v, _ in below) + (0 if own and constants and f"{path}\n{node.own_text()}" in constants else own)
        own += sum(n for _, n in below)
        if node.tag != "article":
            return varying, own
        if own or not inner:
            others.update(id(n) for *_, n in inner)
            found.append((varying, own, node))
        else:  # only a frame around others
            found.extend(inner)
        return 0, 0

    articles: list[tuple[int, int, Node]] = []
    letters(tree, "", articles)
    if articles:
        longest = max(articles, key=lambda a: a[:2])[2]
        others.update(id(n) for *_, n in articles if n is not longest)
    return others


def template_parts(node: Node, path: str, constants: frozenset[str]) -> tuple[bool | None, list[Node]]:
    """Whether the text of an element varies (None: it has none), and the elements in it whose own text is template.

    Constant text is content too where it stands among varying text: a paragraph or list
    item between two that vary, or a heading or label before one.
    """
    if node.skipped or node.aside or node.tag == "header":
        return None, []
    path, text = f"{path}/{node.key}", node.own_text()
    fixed = f"{path}\n{text}" in constants
    parts = [(c, *found) for c in node.children() if (found := template_parts(c, path, constants))[0] is not None]
    places = [i for i, (_, varies, _) in enumerate(parts) if varies]
    template: list[Node] = []
    content = False
    for i in reversed(range(len(parts))):
        child, varies, own = parts[i]
        between = bool(places) and places[0] < i < places[-1] and child.tag not in BOXES
        content = varies or between or (content and child.tag in LEADS)
        if varies or not content:
            template += own
    varies = bool(places) or bool(text and not fixed)
    if fixed and (node.tag in BOXES or not varies):
        template.append(node)
    return (varies if text or parts else None), template


def main_text(tree: Node, constants: frozenset[str] = frozenset(), every: bool = False) -> str:
    """Text of the article if the page marks it, else all but the template; blocks joined by one space.

    With ``every``, other articles are kept too.
    """
    out: list[str] = []
    marked = has_content(tree)
    asides = not has_content(tree, asides=False)  # an article may stand in an odd place, if there is no other
    others = set() if every else other_articles(tree, asides, constants)
    template = {id(node) for node in template_parts(tree, "", constants)[1]} if constants and not marked else frozenset()

    def walk(node: Node, inside: bool) -> None:
        if node.skipped or id(node) in others or (node.tag == "header" and not inside) or (node.aside and not (asides and has_content(node))):
            return
        inside = inside or node.content
        keep = (inside or not marked) and id(node) not in template
        block = node.tag in BLOCKS
        if block:
            out.append(" ")
        for part in node.parts:
            if isinstance(part, Node):
                walk(part, inside)
            elif keep:
                out.append(part)
        if block:
            out.append(" ")

    walk(tree, False)
    return " ".join("".join(out).split())


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """Add ``text``: the main text of every page, empty if there is none or the page is NULL.

    Pages without a host share one group. A column ``text`` of the input is replaced;
    repeated rows are kept.
    """
    host, list_ = "__host", "__constants"
    templates = learn_templates(pages, url, html).select(F.col("host").alias(host), F.col("constants").alias(list_))

    @F.pandas_udf("string")
    def texts(htmls: pd.Series, constants: pd.Series) -> pd.Series:
        return pd.Series([main_text(parse(page), frozenset(fixed) if fixed is not None else frozenset()) if page else ""
                          for page, fixed in zip(htmls, constants)], dtype=object)

    templates = finish_step(templates)
    letters = templates.agg(F.sum(F.length(F.concat_ws("", list_)))).first()[0] or 0
    if letters <= BROADCAST_LETTERS:
        templates = F.broadcast(templates)
    joined = pages.withColumn(host, _hosts(F.col(url).cast("string"))).join(templates, host, "left")
    return joined.withColumn(text, texts(F.col(html), F.col(list_))).drop(host, list_)
