"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree: a node stands for a path of
elements (tag and class), and holds how often each presentation (its sequence of
children) and each content (its text) occurs there.  The entropy of the two
together, as a share of the most it could be, is the node's importance: what
every page of a site repeats has little.  Copies and near-copies of a page count
once: pages that agree on a band of minima of their word pairs, as most do that
share nine tenths of them.  A node of little importance is cut only from pages
where it looks as the site repeats it.

Elements whose tag, role or class names them as menu, footer, advert, form,
comments and the like have no importance on any site, unless they are wrapped
around the page's body: then only what they hold is judged.  Branches without
importance are cut from each page.  If most of the rest lies in what the page marks
as articles or its main part, only that counts.  It is the text, block by block.

A NULL or empty page has an empty text.  Pages without a host form one site.
Repeated rows each get their text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm import tables
from reelcat.llm.components import components
from reelcat.llm.near_duplicates import minima, mixed, shingle_set
from reelcat.session import materialize

#: A node is cut below this importance, if so many different pages have it.
LEAST_IMPORTANCE, LEAST_PAGES = 0.2, 8
#: Minima that near-copies of a page agree on, in at least one band of so many.
BAND_ROWS = 16

#: A quote opens a value only after "=".  What has no end goes on to the end of the page.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Deeper elements follow each other instead of lying in each other.
MOST_NESTED = 100

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
#: Tags, roles and words in class names and ids of what isn't part of an article.
NOT_CONTENT_TAGS = frozenset("head nav footer aside form menu dialog button select option object svg canvas".split()) | RAW
NOT_CONTENT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
NOT_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination pager popup promo "
    "promotion related recommended reply replies share sharing sidebar signup skip social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Of these tags and roles, none is put around a page's body to lay it out.
NEVER_WRAPPERS = RAW | (NOT_CONTENT_TAGS - {"head", "form"}) | (NOT_CONTENT_ROLES - {"form"})
#: These head a page, but inside an article they head the article.
PAGE_HEADS = frozenset(("header", "masthead"))
CONTENT = ("article", "main")


@dataclass(eq=False)
class Element:
    tag: str
    path: str
    parent: Element | None = None
    named: bool = False  # its tag, role or class says that it isn't content
    wrapper: bool = True  # it may be put around the body of a page
    mark: int = 0  # 2 for an article, 1 for the main part of a page
    within: bool = False  # it or an element around it has a mark
    running: bool = True  # neither in a link nor in a menu, footer or the like
    weight: int = 0  # characters of running text in it
    held: int = 0  # of these, those in blocks that it holds
    cut: bool = False  # it or an element around it has no importance on any site


def describe(tag: str, attributes: str, inside: Element) -> Element:
    """An element that opens inside another one."""
    classes, words, first, role = "", set(), set(), ""
    if "=" in attributes:
        for name, *values in NAMES.findall(attributes):
            value = "".join(values)
            if name.lower() == "role":
                role = value.lower()
                continue
            classes += "." + re.sub(r"\d+", "", value)
            for one in value.split():
                found = [w.lower() for w in WORD.findall(one)]
                words.update(found)
                first.update(found[:1])
    if tag in CONTENT:  # "with-sidebar" says something about an article's looks, "comment-5" what it is
        words = first
    heads = not inside.within and (tag in PAGE_HEADS or words & PAGE_HEADS)
    named = tag in NOT_CONTENT_TAGS or role in NOT_CONTENT_ROLES or bool(heads) or (
        tag not in ("html", "body") and not words.isdisjoint(NOT_CONTENT_WORDS))
    wrapper = tag not in NEVER_WRAPPERS and role not in NEVER_WRAPPERS
    mark = 2 if tag == "article" or role == "article" else int(tag == "main" or role == "main")
    return Element(tag, f"{inside.path}/{tag}{classes}", inside, named, wrapper, mark, inside.within or mark > 0,
                   inside.running and wrapper and tag != "a")


def around(element: Element) -> Iterator[Element]:
    """An element and those around it, without the root."""
    while element.parent:
        yield element
        element = element.parent


def judge(elements: list[Element]) -> None:
    """Cut the elements that are named as no content, but not those around the
    page's body: its main part, its longest article or most of its text.  What
    has less than a quarter of the text is no body, and where an article or main
    part has more, other elements beside it aren't either.  Beside a shorter one
    only text in blocks counts.  ``elements`` are in the order of the page, the
    root first."""
    for e in reversed(elements[1:]):
        e.parent.weight += e.weight
        e.parent.held += e.weight * (e.tag not in INLINE)
    total = elements[0].weight
    hold_main = {id(a) for e in elements if e.mark == 1 for a in around(e)}
    longest = (max((e for e in elements if e.mark == mark and not e.named), key=lambda e: e.weight, default=None) for mark in (1, 2))
    marked = [e for e in longest if e]
    hold_marked = {id(a) for m in marked for a in around(m)}
    bodies = [id(m) for m in marked if 4 * m.weight >= total]

    def wraps(e: Element) -> bool:
        if id(e) in hold_main or not e.wrapper:
            return id(e) in hold_main
        if id(e) in hold_marked and 4 * e.weight >= total:
            return True
        return 2 * (e.held if marked else e.weight) > total and {id(a) for a in around(e)}.issuperset(bodies)

    for e in elements[1:]:
        e.cut = e.parent.cut or e.named and not wraps(e)


def read_page(page: str) -> tuple[list[tuple[int, Element, str]], dict[str, list[str]]]:
    """The pieces of text outside of cut elements, each with the number of its
    block and its element, and the children of each path."""
    stack, pieces, styles = [Element("", "")], [], {}
    elements = stack[:]
    at, block = 0, 0

    def add(text: str) -> None:
        if text:
            pieces.append((block, stack[-1], text))
            if stack[-1].running:
                stack[-1].weight += len(text.strip())

    while markup := MARKUP.search(page, at):
        add(page[at:markup.start()])
        at = markup.end()
        if not markup[2]:
            continue
        tag = markup[2].lower()
        if tag not in INLINE:
            block += 1
        if markup[1]:
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
            continue
        if tag in VOID:
            add(" " * (tag == "br"))
            continue
        if tag not in INLINE:  # a new block ends an open paragraph, a new item the one before
            for n in range(len(stack) - 1, 0, -1):
                if stack[n].tag == "p" or stack[n].tag == tag == "li":
                    del stack[n:]
                elif stack[n].tag not in INLINE:
                    break
        if len(stack) > MOST_NESTED:
            stack.pop()
        element = describe(tag, markup[3], stack[-1])
        elements.append(element)
        if tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        stack.append(element)
    add(page[at:])
    judge(elements)
    for e in elements[1:]:
        if not e.cut:
            styles.setdefault(e.parent.path, []).append(e.path)
    return [(block, e, html.unescape(text)) for block, e, text in pieces if not e.cut], styles


def key(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(parts)) - (1 << 63)


def looks_of(pieces: list[tuple[int, Element, str]], styles: dict[str, list[str]]) -> dict[str, int]:
    """For each path a key of it with its presentation and content."""
    contents: dict[str, list[str]] = {}
    for _, element, text in pieces:
        for e in around(element):
            contents.setdefault(e.path, []).append(text)
    return {path: key(path, *dict.fromkeys(styles.get(path, ())), "", *texts) for path, texts in contents.items()}


def bands_of(text: str) -> list[int]:
    """Keys of which near-copies of a text share at least one, most likely."""
    shingles = shingle_set(text, 2)
    if not len(shingles):
        return []
    rows = minima(shingles).reshape(-1, BAND_ROWS).T.astype(np.uint64)
    keys = np.arange(rows.shape[1], dtype=np.uint64)
    for row in rows:
        keys = mixed(keys + row)
    return keys.view(np.int64).tolist()


def text_of(page: str, weak: frozenset[int]) -> str:
    """The page's blocks without the branches that look like one of ``weak``."""
    pieces, styles = read_page(page)
    if weak:
        looks = looks_of(pieces, styles)
        pieces = [p for p in pieces if not any(looks[e.path] in weak for e in around(p[1]))]
    weights = [0, 0]  # of running text outside and inside of what the page marks
    for _, element, text in pieces:
        weights[element.within] += element.running * len(text.strip())
    marked = weights[1] >= weights[0] and any(e.within and text.strip() for _, e, text in pieces)
    blocks: dict[int, list[str]] = {}
    for block, element, text in pieces:
        if element.within or not marked:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


def near_copies(tree: DataFrame) -> DataFrame:
    """The keys ``page`` of all but one of the pages of a host that are near-copies."""
    buckets = tree.select("host", "page", F.explode("bands").alias("band")).select("page", F.xxhash64("host", "band").alias("bucket"))
    leaders = buckets.groupBy("bucket").agg(F.min("page").alias("leader"), F.max("page").alias("last")).where("leader < last")
    links = buckets.join(leaders, "bucket").where("page != leader").select("page", "leader")
    return components(links).where("node != component").select(F.col("node").alias("page"))


def weak_branches(pages: DataFrame) -> DataFrame:
    """``host`` and the keys ``weak`` of what the site repeats at paths that have
    no importance there."""
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            keys, bands, looks = [], [], []
            for host, page in zip(batch.column("host").to_pylist(), tables.texts(batch, "html"), strict=True):
                pieces, styles = read_page(page)
                texts = [p[2] for p in pieces]
                keys.append(key(host, *texts))
                bands.append(bands_of(" ".join(texts)))
                looks.append(looks_of(pieces, styles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array([[key(path) for path in one] for one in looks], pa.list_(pa.int64())),
                 pa.array([list(one.values()) for one in looks], pa.list_(pa.int64()))],
                names=["host", "page", "bands", "paths", "looks"])

    tree = materialize(pages.select("host", "html").mapInArrow(
        nodes, "host string, page long, bands array<long>, paths array<long>, looks array<long>"))
    looks = materialize(tree.join(tables.sized_broadcast(near_copies(tree)), "page", "left_anti")
                        .select("host", "page", F.explode(F.arrays_zip("paths", "looks")).alias("node"))
                        .select("host", "page", "node.paths", "node.looks").distinct()
                        .groupBy("host", "paths", "looks").count())
    n = F.col("count")
    entropy = F.log(F.sum(n)) - F.sum(n * F.log(n)) / F.sum(n)
    weak = (looks.groupBy("host", "paths").agg(F.sum(n).alias("pages"), (entropy / F.log(F.sum(n))).alias("importance"))
            .where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE)))
    # a look is repeated if its own share of the entropy is below the least importance
    return (looks.join(tables.sized_broadcast(weak), ["host", "paths"]).where(n > F.pow("pages", F.lit(1 - LEAST_IMPORTANCE)))
            .groupBy("host").agg(F.collect_list("looks").alias("weak")))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][^:/]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            texts = [text_of(page, frozenset(weak or ())) for page, weak in
                     zip(tables.texts(batch, "html"), batch.column("weak").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    weak = tables.sized_broadcast(weak_branches(pages), 50_000)
    return (pages.join(weak, "host", "left").select("page_id", "url", "html", "weak")
            .mapInArrow(extracted, "page_id long, url string, text string, n_chars long"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page in ``pages``."""
    return extract_text(tables.read(spark, folder, "pages"))
