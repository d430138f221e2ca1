"""Extract the main text of web pages by composite text density.

Articles are long runs of text with few tags and few links; menus, notices and
footers are the opposite.  Every node of the page gets a density: its characters
per tag, lowered by the share of link characters and link tags (Sun, Song and Liao,
"DOM based content extraction via text density", SIGIR 2011).  The node
whose children's densities sum up highest is the article.  The lowest
density on the way from there up to the body is the threshold for further content.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that are never part of an article.
DROPPED = frozenset("""head script style noscript template svg math canvas iframe object embed audio video map nav aside footer form button select textarea
    input dialog menu""".split())
#: Roles, and words in class names and ids, of what surrounds an article.
SURROUNDING = frozenset("""ad ads adv advert adverts advertisement advertising advertorial sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar rail widget complementary footer contentinfo copyright
    comment comments commentlist disqus respond replies share sharing social newsletter subscribe subscription signup login search form dialog
    related recommended pagination pager toolbar skip masthead""".split())
#: Those of them that name boxes of links.  A part of an article that is mostly other text is no such box, but may have such a subject.
LINK_BOXES = frozenset("nav navigation menu breadcrumb breadcrumbs related recommended pagination pager search skip social share sharing toolbar".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What a start tag ends if it is still open, and what it does not look beyond.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
_WORDS = re.compile(r"[a-z]+")
_HIDDEN = re.compile(r"(display\s*:\s*none|visibility\s*:\s*hidden)")


class Node:
    """An element with its texts and elements in page order, and what its subtree holds."""

    __slots__ = ("tag", "parent", "parts", "surrounding", "named", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: Node | None, surrounding: bool = False, named: frozenset[str] = frozenset()) -> None:
        self.tag, self.parent, self.parts, self.surrounding, self.named = tag, parent, [], surrounding, named
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0

    def children(self) -> Iterator[Node]:
        return (p for p in self.parts if not isinstance(p, str))


class _Page(HTMLParser):
    """Builds the tree; tags that are missing or left over are treated as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None)
        self.nodes = [self.root]
        self.depth = 0
        self.depths: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements with each tag

    def _close(self, tags: set[str] | frozenset[str], beyond: set[str] | frozenset[str]) -> None:
        """Leave the innermost open element with one of ``tags``, unless one of ``beyond`` is further in."""
        deepest, border = (max((self.depths[t][-1] for t in some if self.depths[t]), default=0) for some in (tags, beyond))
        if deepest and deepest >= border:
            self._leave(deepest)

    def _leave(self, depth: int) -> None:
        while self.depth >= depth:
            self.depths[self.open.tag].pop()
            self.open, self.depth = self.open.parent, self.depth - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close({"p"}, {"td", "th", "button", "table"})
        if self.open.tag == "head" and tag not in ("title", "meta", "link", "base", "script", "style", "noscript", "template"):
            self._leave(1)  # </head> is missing
        node = Node(tag, self.open, *_surrounds(tag, attrs))
        self.open.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open, self.depth = node, self.depth + 1
            self.depths[tag].append(self.depth)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close({tag}, frozenset() if tag in BLOCKS else {"td", "th", "li", "div", "article", "section"})

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)


def _surrounds(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, frozenset[str]]:
    """Whether an element is surely no part of an article, and the names by which it seems to be none."""
    if tag in DROPPED and tag != "form":
        return True, frozenset()
    form = frozenset({"form"} if tag == "form" else ())
    if not attrs or tag in ("article", "main"):
        return False, form
    values = dict(attrs)
    if "hidden" in values or _HIDDEN.search((values.get("style") or "").lower()):
        return True, form
    names = " ".join(filter(None, map(values.get, ("class", "id", "role")))).lower()
    return False, form | SURROUNDING.intersection(_WORDS.findall(names))


def _around_text(nodes: list[Node]) -> set[int]:
    """Elements that hold the largest article or, on a page without one, most of the text outside of links; and link boxes that are none."""
    chars, links = dict.fromkeys(map(id, nodes), 0), dict.fromkeys(map(id, nodes), 0)
    lost: set[int] = set()
    for node in nodes:
        if node.surrounding or id(node.parent) in lost:
            lost.add(id(node))
    for node in reversed(nodes):
        if id(node) not in lost:
            chars[id(node)] += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
            if node.tag == "a":
                links[id(node)] = chars[id(node)]
            if node.parent:
                chars[id(node.parent)] += chars[id(node)]
                links[id(node.parent)] += links[id(node)]
    text = {n: chars[n] - links[n] for n in chars}
    articles = [n for n in nodes if n.tag in ("article", "main") and text[id(n)]]
    if articles:
        node, found = max(articles, key=lambda n: text[id(n)]), set()
        while node:
            found.add(id(node))
            node = node.parent
    else:
        found = {n for n in text if 2 * text[n] > text[id(nodes[0])]}
    inside: set[int] = set()
    for node in nodes:
        if node.tag in ("article", "main") or id(node.parent) in inside:
            inside.add(id(node))
            if node.named and node.named <= LINK_BOXES and 5 * links[id(node)] < chars[id(node)]:
                found.add(id(node))
    return found


def _mark_surrounding(nodes: list[Node]) -> None:
    """Pass the mark on to all that is inside.  A ``header`` belongs to the article only inside of one, and if it holds its heading.

    Names mark an element only if it doesn't hold the page's text: a wrapper may be named after a sidebar beside the article.
    """
    kept = _around_text(nodes) if any(n.named for n in nodes) else set()
    inside: set[int] = set()
    for node in nodes:  # parents come before their children
        if node.parent and (node.parent.tag in ("article", "main") or id(node.parent) in inside):
            inside.add(id(node))
        node.surrounding |= bool(node.named) and id(node) not in kept
        if node.tag == "header":
            node.surrounding = not (id(node) in inside and any(c.tag in HEADINGS for c in node.children()))
        node.surrounding |= bool(node.parent and node.parent.surrounding)


def _density(node: Node, link_share: float) -> float:
    tags, links = max(1, node.tags), max(1, node.link_chars)
    base = math.log(node.chars / max(1, node.chars - node.link_chars) * node.link_chars + link_share * node.chars + math.e)
    return node.chars / tags * math.log(node.chars / links * tags / max(1, node.link_tags) + 1) / math.log(base + 1)


def _measure(nodes: list[Node]) -> None:
    """Fill in densities, without what surely surrounds an article."""
    for node in reversed(nodes):  # children come after their parents
        if node.surrounding:
            node.chars = node.tags = node.link_chars = node.link_tags = 0
            continue
        node.chars += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    body = nodes[0]
    link_share = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.chars and not node.surrounding:
            node.density = _density(node, link_share)
            if node.parent:
                node.parent.sum += node.density


def _with_runs(node: Node, path: set[int], link_share: float) -> Iterator[Node]:
    """The elements in a node; text that stands directly in it becomes one with the inline elements beside it."""
    run: list[Node | str] = []
    for part in [*node.parts, None]:
        if isinstance(part, str) or part and part.tag not in BLOCKS and id(part) not in path:
            run.append(part)
            continue
        inline = [p for p in run if not isinstance(p, str)]
        if direct := sum(len(p.strip()) for p in run if isinstance(p, str)):
            whole = Node("span", node)
            whole.parts, whole.chars = run, direct + sum(p.chars for p in inline)
            whole.tags = sum(p.tags + 1 for p in inline if not p.surrounding)
            whole.link_chars, whole.link_tags = sum(p.link_chars for p in inline), sum(p.link_tags for p in inline)
            whole.density = _density(whole, link_share)
            yield whole
        else:
            yield from inline
        run = []
        if part:
            yield part


def _content(nodes: list[Node]) -> list[Node]:
    """The nodes that hold the article, in page order."""
    best = max(nodes, key=lambda n: (n.sum or n.density) if not n.surrounding else -1.0)
    path, threshold = {id(best)}, best.density
    node = best
    while node.parent:
        node = node.parent
        path.add(id(node))
        threshold = min(threshold, node.density)
        if node.tag in ("article", "main"):
            best = node  # an article is taken whole
    in_article = best.tag in ("article", "main")
    link_share = nodes[0].link_chars / max(1, nodes[0].chars)
    found, todo = [], [nodes[0]]
    while todo:
        node = todo.pop()
        if node is best:
            found.append(node)
        elif id(node) in path:
            todo += reversed(list(_with_runs(node, path, link_share)))
        elif (not in_article or node.tag == best.tag == "article") and node.density >= threshold and not node.surrounding:
            found.append(node)
    return found


def _blocks(top: Node) -> Iterator[str]:
    """Texts between the borders of blocks, with single spaces."""
    now: list[str] = []
    todo: list[Node | str | None] = [top]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            now.append(part)
        elif part is None or part.tag in BLOCKS:
            if text := " ".join("".join(now).split()):
                yield text
            now = []
        elif part.tag == "br":
            now.append(" ")
        if isinstance(part, Node) and not part.surrounding:
            if part.tag in BLOCKS:
                todo.append(None)
            todo += reversed(part.parts)
    if text := " ".join("".join(now).split()):
        yield text


def extract(html: str | None) -> str:
    """The main text of one page, its blocks joined by blank lines."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    _mark_surrounding(page.nodes)
    _measure(page.nodes)
    return "\n\n".join(block for node in _content(page.nodes) for block in _blocks(node))


def main_text(html: Column) -> Column:
    @F.pandas_udf(T.StringType())
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(extract, na_action=None).astype(object)

    return texts(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages``: ``page_id, url, text, n_chars`` (its code points).

    A null or empty page, and one without any text, gives an empty string.  Page text
    outside of any tag counts as a block.  Repeated rows are extracted alike; other
    columns don't matter.
    """
    return pages.select("page_id", "url", main_text(F.col("html").cast("string")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
