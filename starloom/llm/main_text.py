"""Main text of web pages by composite text density.

Each element gets a density: the characters outside links per tag outside
links.  The element whose children's densities have the largest sum holds the
article.  The smallest density on the path from the body to it is the threshold
at which text beside it on that path still belongs to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Markup in the order in which it is tried at a "<": comment, tag, declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>"
    r"|<[!?/][^>]*+>", re.DOTALL)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?",
                       re.IGNORECASE)
UNFINISHED_TAG = re.compile(r"<[/!?a-zA-Z][^>]*\Z")

#: Elements whose content is never text of the page; it holds no markup either.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math"}
#: Elements that stand beside an article.
BESIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select",
          "head"}
#: Words in a class, id or role that mark menus, notices, adverts and reader comments.
BESIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "disqus",
    "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "promotion", "related", "replies", "search", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn",
          "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: An opening tag ends an open element of these names, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements of these names hold back such an end.
CONTAINERS = {"ul", "ol", "dl", "table", "div", "article"} | BESIDE
ARTICLES = {"article", "main"}


class Element:
    """An element with the counts of its subtree; ``parts`` holds its text and children."""

    __slots__ = ("name", "parent", "parts", "chars", "link_chars", "tags", "link_tags")

    def __init__(self, name: str, parent: Element | None) -> None:
        self.name, self.parent, self.parts = name, parent, []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1

    def density(self) -> float:
        return (self.chars - self.link_chars) / max(1, self.tags - self.link_tags)


def _beside(name: str, attributes: str, in_article: bool) -> bool:
    if name in BESIDE and not (name == "header" and in_article):
        return True
    for key, *values in ATTRIBUTE.findall(attributes) if "=" in attributes or "hidden" in attributes else ():
        value, key = "".join(values).lower(), key.lower()
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return True
        if key != "aria-hidden" and not BESIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", value)) \
                and name not in ("body", "html", *ARTICLES):
            return True
    return False


def parse(page: str) -> Element:
    """The page's elements without those that stand beside an article.

    Left-out elements are read like any other, so they end where others would,
    but are no part of their parent.
    """
    root = node = Element("html", None)
    at, end = 0, len(page)
    tail = UNFINISHED_TAG.search(page, max(page.rfind("<"), 0))
    if tail:
        end = tail.start()

    def add_text(piece: str) -> None:
        if piece:
            node.parts.append(html.unescape(piece))

    while at < end:
        found = MARKUP.search(page, at, end)
        if not found:
            add_text(page[at:end])
            break
        add_text(page[at:found.start()])
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        closing, attributes = found[1] or found[4], found[3] or found[6] or ""
        if not closing and name in RAW:
            stop = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at, end)
            at = stop.end() if stop else end
            continue
        if closing:
            up = node
            while up and up.name != name:
                up = up.parent
            if up and up.parent:
                node = up.parent
            continue
        if name in ("html", "body"):
            continue
        if name not in INLINE and name != "br":
            up = node
            while up.parent and (up.name in INLINE or up.name == "p"):
                if up.name == "p":
                    node = up.parent
                    break
                up = up.parent
        if name in ENDS:
            up = node
            while up.parent and up.name not in CONTAINERS:
                if up.name in ENDS[name]:
                    node = up.parent
                up = up.parent
        if name in VOID:
            node.tags += 1
            node.parts.append(" " if name in ("br", "hr") else "")
            continue
        up = node
        while up and up.name not in ARTICLES:
            up = up.parent
        child = Element(name, node)
        if not _beside(name, attributes, up is not None):
            node.parts.append(child)
        node = child
    return root


def _in_order(root: Element) -> list[Element]:
    found, open_elements = [], [root]
    while open_elements:
        element = open_elements.pop()
        found.append(element)
        open_elements.extend(p for p in reversed(element.parts) if isinstance(p, Element))
    return found


def _text(root: Element) -> str:
    pieces, rest = [], [root]
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            pieces.append(part)
            continue
        edge = "" if part.name in INLINE else " "
        pieces.append(edge)
        rest.extend([edge, *reversed(part.parts)])
    return " ".join("".join(pieces).split())


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by single spaces."""
    root = parse(page or "")
    elements = _in_order(root)
    for element in reversed(elements):
        element.chars += sum(len(p.strip()) for p in element.parts if isinstance(p, str))
        if element.name == "a":
            element.link_chars, element.link_tags = element.chars, element.tags
        if element.parent:
            for count in ("chars", "link_chars", "tags", "link_tags"):
                setattr(element.parent, count,
                        getattr(element.parent, count) + getattr(element, count))
    best = max(elements, key=lambda e: sum(
        p.density() for p in e.parts if isinstance(p, Element) and p.name not in INLINE))
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(element.density() for element in path)
    for inner, outer in zip(path, path[1:], strict=False):
        outer.parts = [p for p in outer.parts if isinstance(p, str) or p is inner
                       or p.density() >= threshold]
    return _text(root)


def extracted_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    A null or empty ``html`` and a page without an article give an empty text.
    Other columns are left out; repeated rows stay repeated.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars bigint")
