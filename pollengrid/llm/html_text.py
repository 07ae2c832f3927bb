"""Main text of web pages by composite text density.

The page becomes a tree of elements. Each element's density is its text per tag, lowered the
more of that text is links; a density sum adds up the densities of an element's children. The element with the largest sum is
the core of the article. Elements on the path from it to the body set a threshold: the text
of every densest subtree at or above it is part of the article as well.

Parts whose tag, role, class or id says that they are navigation, adverts, comments and the
like are left out before anything is measured, so short articles don't lose to long footers.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}  # text inside isn't markup
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ASIDE = {"nav", "footer", "aside", "form", "head", "button", "select", "dialog", "menu"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CLOSES_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
CLOSES_SELF = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
ARTICLE_WEIGHT = 2  # an article or main element may be this much less dense, so short ones keep their headings
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "dialog", "menu", "menubar"}
# Words in a class or id that mark a part as no article text.
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|"
    r"pagination|popup|privacy|promo|promoted|promotion|related|replies|search|share|sharing|sidebar|signup|site-header|page-header|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?![a-z])"
)
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)


class Element:
    __slots__ = ("tag", "parent", "children", "parts", "chars", "tags", "link_chars", "links", "density", "left_out")

    def __init__(self, tag: str, parent: Element | None):
        self.tag, self.parent = tag, parent
        self.children: list[Element] = []
        self.parts: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.links = 0
        self.density = 0.0
        self.left_out = parent is not None and parent.left_out


def _is_aside(tag: str, attributes: str, parent: Element) -> bool:
    if tag in ASIDE or tag in RAW or (tag == "header" and not _within(parent, "article")):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in ASIDE_ROLES):
            return True
        if name in ("class", "id") and ASIDE_NAMES.search(value.replace("_", "-")):
            return True
    return False


def _within(element: Element | None, tag: str) -> bool:
    while element:
        if element.tag == tag:
            return True
        element = element.parent
    return False


def parse(page: str) -> Element:
    """The tree of a page without the parts that are no article text. Unclosed and misplaced tags
    are repaired the way browsers do in common cases, also within parts that are left out: those know
    their parent, but it doesn't list them."""
    root = here = Element("body", None)
    at = 0
    while at < len(page):
        found = TAG.search(page, at)
        stop = found.start() if found else len(page)
        if stop > at and not here.left_out:
            here.parts.append(page[at:stop])
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            closing = here
            while closing and closing.tag != tag:
                closing = closing.parent
            if closing and closing.parent:
                here = closing.parent
            elif tag == "p" and not here.left_out:
                here.parts.append(Element("p", here))
            continue
        if tag in ("html", "body"):
            continue
        if tag in CLOSES_P:
            here = _close(here, {"p"}, {"article", "div", "section", "td", "th", "li", "button", "table", "blockquote"})
        elif tag in CLOSES_SELF:
            here = _close(here, {"td", "th"} if tag in ("td", "th") else {"dt", "dd"} if tag in ("dt", "dd") else {tag}, CLOSES_SELF[tag])
        has_content = tag not in VOID and not found[3].endswith("/")
        element = Element(tag, here)
        if not here.left_out:
            element.left_out = has_content and _is_aside(tag, found[3], here)
            if element.left_out:
                here.parts.append(Element("hr", here))  # keeps the text before and after apart
            else:
                here.parts.append(element)
                here.children.append(element)
        if has_content and tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif has_content:
            here = element
    return root


def _close(here: Element, tags: set[str], stops: set[str]) -> Element:
    """The parent of the nearest open element of `tags`, or `here` if a stop is nearer."""
    element = here
    while element.parent and element.tag not in stops:
        if element.tag in tags:
            return element.parent
        element = element.parent
    return here


def _measure(root: Element) -> list[Element]:
    """Sets the counts and the composite text density of every element; returns them, children first."""
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack.extend(element.children)
    order.reverse()
    for element in order:
        element.chars = sum(len(p.strip()) for p in element.parts if isinstance(p, str))
        for child in element.children:
            element.chars += child.chars
            element.tags += child.tags + 1
            element.link_chars += child.link_chars
            element.links += child.links
        if element.tag == "a":
            element.link_chars, element.links = element.chars, 1
    ratio = root.link_chars / root.chars if root.chars else 0.0
    for element in order:
        if element.chars:
            plain = max(element.chars - element.link_chars, 1)
            base = math.log(element.chars / plain * element.link_chars + ratio * element.chars + math.e)
            linked = (element.chars / max(element.link_chars, 1)) * (max(element.tags, 1) / max(element.links, 1))
            element.density = element.chars / max(element.tags, 1) * math.log1p(linked) / math.log1p(base)
    return order


def main_text(page: str | None) -> str:
    """The article of a page as plain text: character references decoded, white space within a
    block as one blank, blocks in page order joined by one blank. Empty for an empty page."""
    root = parse(page or "")
    order = _measure(root)
    sums = {id(e): sum(c.density for c in e.children if c.tag not in INLINE) or e.density for e in order}
    best = max(order[::-1], key=lambda e: sums[id(e)])
    threshold, above = best.density, best
    while above.parent:
        above = above.parent
        threshold = min(threshold, above.density)
    chosen: set[int] = {id(best)}
    stack = [root]
    while stack:
        element = stack.pop()
        weight = ARTICLE_WEIGHT if element.tag in ("article", "main") else 1
        if weight * element.density >= threshold and element.chars and element.links <= element.tags / 2:
            inner = max((c for c in element.children), key=lambda c: sums[id(c)], default=None)
            if inner is None or sums[id(element)] >= sums[id(inner)]:
                chosen.add(id(element))
                continue
        stack.extend(element.children)
    out: list[str] = []
    walk: list[tuple[Element | str, bool]] = [(root, False)]
    while walk:
        part, inside = walk.pop()
        if isinstance(part, str):
            if inside:
                out.append(html.unescape(part))
            continue
        inside = inside or id(part) in chosen
        if part.tag not in INLINE:
            out.append(" ")
            walk.append((" ", inside))
        walk.extend((p, inside) for p in reversed(part.parts))
    return " ".join("".join(out).split())


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of `pages` (columns page_id, url and html). A null
    page has an empty text, and a page without an article too."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = pages.select("page_id", "url").schema
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kinds)
    found = pages.select("page_id", "url", F.col("html").cast("string").alias("html")).mapInArrow(extract, f"{schema}, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
