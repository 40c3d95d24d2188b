"""Main text of web pages, using a style tree of each site.

The pages of a host are merged into one tree: elements with the same tags and classes
from the root down are one node. How much a node's layout and text vary over the host's
pages, as entropy, says how much it matters. Branches that look and read alike on page
after page are templates and go. So do branches whose element or class names a role
other than article text, such as menus, adverts or reader comments.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.words import small_batches
from tierwise.storage import ship_package

MIN_PAGES = 10
LOW_IMPORTANCE = 0.2
NODES = "host string, node long, layout long, content long, pages long"
TEXTS = "page_id long, url string, text string"

# A quote matters right after "=" only. A tag without an end takes the rest of the page, so
# that every part of a page is read once.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
                  r"|<(script|style|template|noscript|textarea|title|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
                  r"|<svg(?=[\s/>])[^>]*(?:(?<=/)>|>.*?(?:</svg\s*>|(?=</?(?:article|main|body)[\s>])|\Z))"
                  r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|))*+)(?:>|\Z)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that end the text line they stand in.
_BLOCK = frozenset("""address article aside blockquote body br button center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p
    pre section select summary table tbody td tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CHROME = frozenset("head nav footer aside button select menu dialog object audio video canvas".split())
# Words of class, id or role names that mark a branch as something else than the article.
_ROLE = re.compile(r"""(^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?
    |disqus|footer|gdpr|login|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|recommend\w*|related
    |repl(?:y|ies)|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widgets?)(?=$|[\s_-])""",
                   re.I | re.X)
# What the names of such parts are made of besides. Inside an article a name tells a role only
# if it has no other words: "share-buttons" does, "share-price" may be about the story.
_PART = re.compile(r"""\d*|actions|area|articles|bars?|blocks?|body|box|buttons?|content|container|count|feed|forms?|group|header|heading
    |icons?|inner|inline|inputs?|items?|links?|lists?|main|outer|page|panel|posts?|replies|row|sections?|site|slots?|stories|text|threads?
    |titles?|top|bottom|left|right|units?|wrap|wrapper""", re.I | re.X)
_READERS = re.compile(r"comment|disqus|repl", re.I)
_ENDS = {"p": frozenset(["p"]), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
         "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]),
         "option": frozenset(["option"])}
_CLOSES_P = _BLOCK - {"br", "button", "option", "select"}
_TABLE = frozenset("table caption thead tbody tfoot tr td th".split())


@lru_cache(maxsize=100_000)
def _node(parent: int, tag: str, names: str) -> int:
    """The style-tree node below ``parent`` with this tag and these class names."""
    return int.from_bytes(blake2b(f"{parent} {tag} {names}".encode(), digest_size=8).digest(), "big", signed=True)


@lru_cache(maxsize=100_000)
def _role_in_article(names: str) -> int:
    """``_role`` by those names alone that consist of roles' words and words for parts of a page."""
    return _role(" ".join(n for n in names.split() if all(_PART.fullmatch(w) or _ROLE.fullmatch(w) for w in re.split("[_-]", n))))


@lru_cache(maxsize=100_000)
def _role(names: str) -> int:
    """How surely the names tell another role than article text.

    0: not at all. 1: a role's word later in a name, as in "has-sidebar", which may be
    about the layout. 2: a name that starts with it. 3: one that starts with a word for
    readers' comments, which can be longer than the article and be marked up like one.
    """
    sure = 0
    for m in _ROLE.finditer(names):
        sure = max(sure, 1 if m[1] in ("-", "_") else 3 if _READERS.match(m[0].strip()) else 2)
    return sure


class Branch:
    """Part of a page whose text is taken or left as a whole, without the branches in it."""

    __slots__ = ("outer", "named", "role", "article", "template", "chars", "held", "open", "gone")

    def __init__(self, outer: Branch | None, role: int = 0, article: bool = False, template: int | None = None):
        self.outer, self.named = outer, role > 0
        self.role = max(role, outer.role) if outer else role
        self.article = article or bool(outer and outer.article)
        self.template = template  # the node, if it may be one
        self.chars, self.held, self.open, self.gone = 0, 0, True, False


class Element:
    """An open element: its style-tree node, and its branch unless its text is left out."""

    __slots__ = ("tag", "node", "branch", "counted", "children", "texts")

    def __init__(self, tag: str, node: int, branch: Branch | None, counted: bool):
        self.tag, self.node, self.branch, self.counted = tag, node, branch, counted
        self.children: list[str] = []
        self.texts: list[str] = []


def read_page(html: str, low: Mapping[int, int], closed: list[Element] | None = None) -> str:
    """The page's article text; ``low`` holds the template nodes and their usual texts.

    Their branches go; inside an article element, only blocks with the usual text do, so
    that neither words of a sentence nor a page's own text in a template's place is lost.

    Text counts as article text inside ``article`` or ``main`` elements; in a page
    without such text, anywhere in it. A branch whose names tell another role goes,
    unless it holds most of that text; so does a form, since some sites put whole pages in
    one. ``closed`` collects the elements for counting.
    """
    branches = [Branch(None)]
    stack = [Element("", 0, branches[0], closed is not None)]
    templates: set[int] = set()
    usual: defaultdict[int, list[str]] = defaultdict(list)  # texts of possible templates
    places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements with a tag, in the stack
    blocks = [0]  # places of the open block elements
    pieces: list[tuple[Branch | None, str]] = []
    at = 0

    def add(text: str) -> None:
        top = stack[-1]
        if not text.isspace():
            if top.counted:
                top.texts.append(text)
            if top.branch:
                top.branch.chars += len(text)
        if top.branch:
            pieces.append((top.branch, text))

    def close() -> None:
        done = stack.pop()
        places[done.tag].pop()
        if done.tag in _BLOCK:
            blocks.pop()
        if closed is not None:
            closed.append(done)
        elif done.branch and done.node == done.branch.template:
            usual[done.node] += done.texts
        if done.counted:
            # A node's text is that of its whole branch, so no branch hides varied text.
            stack[-1].texts.append(str(_digest(" ".join(done.texts))) if done.texts else "")

    for m in _TAG.finditer(html):
        if m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCK:
            pieces.append((None, "\n<"))
        if m[2]:
            # An end tag does not reach out of a table cell, nor that of inline text out of its block.
            wall = (0 if tag in _TABLE else max(places[t][-1] if places[t] else 0 for t in ("td", "th"))
                    if tag in _BLOCK else blocks[-1])
            if places[tag] and places[tag][-1] > wall:
                end = places[tag][-1]
                while len(stack) > end:
                    close()
            continue
        ends = _ENDS.get(tag, ())
        while (block := stack[blocks[-1]].tag) in ends or (block == "p" and tag in _CLOSES_P):
            end = blocks[-1]
            while len(stack) > end:
                close()
        top = stack[-1]
        top.children.append(tag)
        if tag in _VOID or (m[4].endswith("/") and (tag == "math" or places["math"])):
            continue
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])) if m[4] else ""
        node = _node(top.node, tag, names)
        branch, counted = top.branch, top.counted
        if branch and (tag in _CHROME or (tag == "header" and not branch.article)):
            branch = None
        elif branch:
            template = node if node in low and (tag in _BLOCK or not branch.article) else None
            if template is not None and not (branch.article or tag in ("article", "main")):
                templates.add(node)
            role = (_role_in_article if branch.article else _role)(names) if names and tag not in ("html", "body") else 0
            if tag == "form":
                role = max(role, 2)
            article = tag in ("article", "main") and not branch.article
            if role or article or template is not None:
                branch = Branch(branch, role, article, template)
                branches.append(branch)
                counted = counted or template is not None
        places[tag].append(len(stack))
        if tag in _BLOCK:
            blocks.append(len(stack))
        stack.append(Element(tag, node, branch, counted))
    if at < len(html):
        add(html[at:])
    while len(stack) > 1:
        close()
    if closed is not None:
        return ""
    templates.update(node for node, texts in usual.items() if _digest(" ".join(texts)) == low[node])
    return _chosen(branches, pieces, templates)


def _chosen(branches: list[Branch], pieces: list[tuple[Branch | None, str]], templates: set[int]) -> str:
    """The text of article elements, else that of the whole page, without other roles.

    A branch with another role stays if it holds more than half of the text in question.
    Among article elements, text outside them that has no other role counts as well, so
    teasers in a list of related articles do not stand in for a page's own text. Names
    that surely tell another role count only where nothing else is left. Branches of
    ``templates`` go, but an article without other text, such as one of many copies, stays.
    """
    for article, most, whole in ((True, 2, False), (True, 2, True), (False, 1, False), (False, 3, False)):
        for b in branches:
            b.gone = not whole and (b.template in templates or bool(b.outer and b.outer.gone))
        total = 0
        for b in branches:
            b.held = b.chars if b.role <= most and not b.gone and (b.article or not article) else 0
            total += b.held or (b.chars if not b.role else 0)
        for b in reversed(branches):
            if b.outer:
                b.outer.held += b.held
        for b in branches:
            b.open = (not b.outer or b.outer.open) and (not b.named or 2 * b.held > total)
        text = _joined([t for b, t in pieces if b is None or (b.open and not b.gone and (b.article or not article))])
        if text:
            return text
    return ""


def _joined(pieces: list[str]) -> str:
    """Blocks in order with a space between them; white space in a block is one space."""
    blocks = "".join(p if p == "\n<" else unescape(p).replace("<", "\x00") for p in pieces).split("\n<")
    return " ".join(" ".join(blocks).split()).replace("\x00", "<")


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _page_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and host, how often each node had each layout and each text."""
    for batch in small_batches(batches, "html", 4 << 20):
        counts: dict[tuple, int] = {}
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            elements: list[Element] = []
            read_page(html or "", {}, elements)
            seen: dict[int, tuple[list[str], list[str]]] = {}
            for e in elements:
                layout, texts = seen.setdefault(e.node, ([], []))
                layout += e.children
                texts += e.texts
            for node, (layout, texts) in seen.items():
                key = (host, node, _digest(" ".join(dict.fromkeys(layout))), _digest(" ".join(texts)))
                counts[key] = counts.get(key, 0) + 1
        columns = list(zip(*counts)) or [()] * 4
        yield pa.record_batch([pa.array(columns[0], pa.string()), *[pa.array(c, pa.int64()) for c in columns[1:]],
                               pa.array(list(counts.values()), pa.int64())], names=[f.split()[0] for f in NODES.split(", ")])


def node_importance(pages: DataFrame) -> DataFrame:
    """Importance from 0 to 1 of every style-tree node: host, node, pages, importance, usual.

    ``usual`` is the digest of the text that most pages have there. The importance is the
    larger of two entropies over the host's pages, that of the node's layouts and that of its
    texts, each divided by its largest possible value. ``pages`` has host and html. Each kind
    of variant is counted before any row is shuffled, so one host with most of the pages
    spreads over all tasks.
    """
    ship_package(pages.sparkSession)
    counts = pages.select("host", "html").mapInArrow(_page_nodes, NODES)

    def spread(column: str) -> DataFrame:
        each = counts.groupBy("host", "node", column).agg(F.sum("pages").alias("c"))
        return each.groupBy("host", "node").agg(
            F.sum("c").alias("pages"), F.sum(F.col("c") * F.log("c")).alias("s"),
            F.max_by(column, F.struct("c", column)).alias("usual")).select(
            "host", "node", "pages", "usual", F.when(F.col("pages") > 1, 1 - F.col("s") / F.col("pages") / F.log("pages"))
            .otherwise(1.0).alias(column))

    both = spread("layout").drop("usual").join(spread("content").drop("pages"), ["host", "node"])
    return both.select("host", "node", "pages", F.greatest("layout", "content").alias("importance"), "usual")


def extract_articles(pages: DataFrame, low: float = LOW_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """The main text of every page: page_id, url, text.

    ``pages`` has page_id, url and html. Branches whose importance is below ``low`` go, if
    at least ``min_pages`` pages of the host have them; inside an article element these are
    blocks with the same text as on most pages, unless it has no other text. Menus, headers,
    footers, forms, adverts, notices and comments go too, but a branch that only its names
    mark as such stays if it holds most of the page's article text. Character
    references are decoded, white space in a block becomes one space, and blocks are
    joined by one space. A null or empty page, or one without article text, gives an
    empty text. Pages without a url form a site of their own. One row for each input
    row; other columns are dropped.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[\w+.-]*:?//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"))
    templates = (node_importance(pages).filter((F.col("importance") < low) & (F.col("pages") >= min_pages))
                 .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("node", "usual"))).alias("low")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html", 4 << 20):
            texts = [read_page(html or "", dict(nodes or ()))
                     for html, nodes in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                  names=["page_id", "url", "text"])

    return (pages.join(templates, "host", "left").select("page_id", "url", "html", "low").mapInArrow(run, TEXTS))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_articles(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
