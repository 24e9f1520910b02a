"""Find the article in a web page by scoring its element tree, and return its text."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split())
# Elements that are never part of an article's text.
NEVER = frozenset(
    "aside audio button canvas datalist dialog embed footer head iframe input math menu nav noscript object "
    "progress script select search style svg template textarea title video".split())
# Words in class, id or role that name page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies complementary disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pagination pager popup promo promotion related replies reply respond search share "
    "sharing sidebar skip social sponsor sponsored subscribe subscription toolbar widget widgets".split())
# An opening tag of the key closes open elements of the values.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPE = frozenset("article aside blockquote body div dl fieldset footer form header li main nav ol section table "
                  "td th ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WHOLE = frozenset("html body article main".split())
TEXT = frozenset("p pre blockquote td li dd".split()) | HEADINGS


class Node:
    __slots__ = ("tag", "marks", "hidden", "parent", "children", "wraps", "score", "chars", "linked")

    def __init__(self, tag: str, attrs: list, parent: Node | None):
        named = dict(attrs)
        self.tag, self.parent, self.children = tag, parent, []
        self.marks = set(re.findall(r"[a-z]+", " ".join(
            named.get(k) or "" for k in ("class", "id", "role")).lower())) if attrs else ()
        self.hidden = "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", "").lower()
        self.wraps = False  # holds an article or a page's heading
        self.score, self.chars, self.linked = 0.0, 0, 0


class Tree(HTMLParser):
    """Builds the element tree, closing what pages leave open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", [], None)
        self.nodes = [self.root]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body") and self.at is self.root:
            return
        closes = CLOSES.get(tag, frozenset())
        if tag in BLOCK:
            closes = closes | {"p"} | (HEADINGS if tag in HEADINGS else set())
        if closes:
            open_ = self.at
            while open_.parent:
                if open_.tag in closes:
                    self.at = open_.parent
                elif open_.tag in SCOPE:
                    break
                open_ = open_.parent
        node = Node(tag, attrs, self.at)
        self.at.children.append(node)
        self.nodes.append(node)
        if tag in ("article", "main", "h1"):
            up = self.at
            while up and not up.wraps:
                up.wraps, up = True, up.parent
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math", "path"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        open_ = self.at
        while open_.parent and open_.tag != tag:
            open_ = open_.parent
        if open_.parent:
            self.at = open_.parent

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)


def furniture(node: Node) -> bool:
    """Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and the like."""
    if node.tag in NEVER or node.hidden:
        return True
    if node.tag in WHOLE or node.tag in HEADINGS:
        return False
    if node.tag in ("form", "header"):
        up = node.parent
        while up and up.tag not in ("article", "main"):
            up = up.parent
        return not (node.wraps and (node.tag == "form" or up))
    return bool(node.marks) and not node.wraps and not FURNITURE.isdisjoint(node.marks)


def blocks(node: Node) -> list[str]:
    """The text of ``node`` by blocks, in page order, white space turned into single spaces."""
    out: list[str] = []
    parts: list[str] = []
    todo: list = [node]

    def flush() -> None:
        if text := " ".join("".join(parts).split()):
            out.append(text)
        parts.clear()

    while todo:
        x = todo.pop()
        if x is None:
            flush()
        elif isinstance(x, str):
            parts.append(x)
        elif x.tag == "br":
            parts.append(" ")
        elif x is node or not furniture(x):
            if x.tag in BLOCK:
                flush()
                todo.append(None)
            todo.extend(reversed(x.children))
    flush()
    return out


def measure(tree: Tree) -> None:
    """Characters and linked characters of each node, without furniture, and points from paragraphs.

    A paragraph has a point, one for each comma and one for each 100 characters up to three. Its
    parent gets them all, the next ancestor half, those above a third, a quarter and so on.
    """
    for node in reversed(tree.nodes):  # children come after their parents
        if node is not tree.root and furniture(node):
            node.chars = node.linked = 0
            node.score = 0.0
            continue
        own = [x for x in node.children if isinstance(x, str) and not x.isspace()]
        node.chars += sum(map(len, own))
        if node.tag == "a":
            node.linked = node.chars
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
    for node in tree.nodes:
        loose = node.tag in BLOCK and node.tag not in TEXT and any(
            isinstance(x, str) and not x.isspace() for x in node.children)
        if not node.chars or not (node.tag in TEXT or loose):
            continue
        commas = sum(x.count(",") for x in node.children if isinstance(x, str))
        points = (1 + commas + min(node.chars // 100, 3)) * (1 - node.linked / node.chars)
        up, share = (node if loose else node.parent), 1
        while up and share <= 5:
            up.score += points / share
            up, share = up.parent, share + 1


def extract(page: str) -> str:
    """The main text of a page: the best container and those of its siblings that belong to it."""
    tree = Tree()
    tree.feed(page)
    tree.close()
    measure(tree)

    def worth(node: Node) -> float:
        return node.score * (1 - node.linked / node.chars) if node.chars else 0.0

    best = max((n for n in tree.nodes if n.tag in BLOCK and n.tag not in TEXT), key=worth)
    if not worth(best):
        return "\n".join(blocks(tree.root))
    up = best
    while up:  # parts of one article stay together
        if up.tag in ("article", "main"):
            best = up
        up = up.parent
    if best.tag in WHOLE or not best.parent:
        return "\n".join(blocks(best))
    found = []
    for node in best.parent.children:
        if node is best or isinstance(node, Node) and not furniture(node) and node.chars and (
                node.tag in HEADINGS or worth(node) >= max(3.0, 0.2 * worth(best))
                or node.tag == "p" and node.linked < 0.25 * node.chars):
            found += blocks(node)
    return "\n".join(found)


@F.arrow_udf(StringType())
def main_text(page: pa.Array) -> pa.Array:
    """Text of the article in each page; empty for a null or empty page, or one without text."""
    return pa.array([extract(x.as_py()) if x.is_valid else "" for x in page], type=pa.string())
