"""The main text of web pages, found by scoring the tree of elements.

Every paragraph gives points for its length and commas to the elements around
it: all of them to its parent, half to the next one up, a third to the next.
An element's points are discounted by the share of its text that is link text.
The element with most points is in the article. The whole article is the
``article`` or ``main`` element around it, or else the element around all prose
of the page. Next to the best element only lists of links are left out, and
siblings of the article that hold prose or are headings are kept with it.

Elements that never belong to an article (menus, headers, footers, side bars,
forms, scripts, styles) and those named after notices, adverts or reader
comments are left out before scoring. That is decided once the whole tree is
known, as page layouts also put such names and tags around the article itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select|title)\b[^>]*?>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SPACE = re.compile(r"\s+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = set("head nav header footer aside form button menu dialog object canvas audio video label fieldset".split())
BLOCKS = set("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
FRAMES = {"article", "main"}
TEXTUAL = set("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
CLOSED_BY_BLOCK = {"p"}
CLOSED_BY_SAME = set("li dt dd tr td th option p".split())
UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|popup|modal"
    r"|comments?|replies|disqus|respond|side-?bar|nav\w*|menu|breadcrumbs?|footer|header|masthead|social|share|sharing"
    r"|related|recommend\w*|widget|pager|pagination|toolbar|login|signup|search|gdpr|alert)(?:$|[\s_-])", re.I)
# Names that tell how the page around an element is laid out, not what is in it.
LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s))(?:(?:has|with|without|no)[-_]|elementor)\S*", re.I)
# Names of what others than the author add to a page; the other unwanted names also occur on parts of articles.
ADDED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|newsletter|subscribe|comments?|replies|disqus"
    r"|respond|side-?bar|related|recommend\w*|gdpr)(?:$|[\s_-])", re.I)
WANTED, DOUBTFUL, NAMED, TAGGED = range(4)


@dataclass
class Element:
    """An open or closed element with the text blocks in it, in page order."""

    tag: str
    parent: Element | None
    mark: int = WANTED
    skipped: int = WANTED
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    prose: int = 0
    blocks: list[int] = field(default_factory=list)
    children: list[Element] = field(default_factory=list)

    def worth(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


@dataclass
class Block:
    """A run of text between two tags that start or end a block."""

    text: str
    element: Element
    link_chars: int
    prose: int


def _around(element: Element) -> Iterator[Element]:
    """The element and those around it, the innermost first."""
    up: Element | None = element
    while up is not None:
        yield up
        up = up.parent


def _mark(tag: str, names: str) -> int:
    """Whether an element looks unwanted, and by what."""
    if tag in SKIPPED and tag not in ("form", "fieldset", "label"):
        return TAGGED
    names = LAYOUT_NAMES.sub("", names) if tag not in ("html", "body", "article", "main") else ""
    if names and UNWANTED.search(names):
        return NAMED if ADDED.search(names) else DOUBTFUL
    return DOUBTFUL if tag in SKIPPED else WANTED


def _tree(html: str) -> tuple[list[Element], list[Block]]:
    """All elements, each after the one around it, and all text blocks."""
    root = here = Element("", None)
    elements, blocks = [root], []
    run: list[str] = []
    links, link_chars, at = 0, 0, 0

    def close_block() -> None:
        nonlocal link_chars
        text = _SPACE.sub(" ", "".join(run)).strip() if run else ""
        run.clear()
        if text:
            linked = min(link_chars, len(text))
            prose = len(text) - linked if here.tag in ("p", "pre", "td", "blockquote") or len(text) >= 80 else 0
            blocks.append(Block(text, here, linked, prose))
        link_chars = 0

    def add(raw: str) -> None:
        nonlocal link_chars
        if raw:
            text = unescape(raw) if "&" in raw else raw
            run.append(text)
            if links:
                link_chars += len(text)

    def close(tag: str) -> None:
        nonlocal here
        up = here
        while up is not None and up.tag != tag:
            up = up.parent
        if up is not None and up.parent is not None:
            here = up.parent

    for found in _MARKUP.finditer(html):
        add(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        elif tag == "a":
            links = 0 if found[2] else 1
        elif tag in BLOCKS or tag in SKIPPED:
            close_block()
            if found[2]:
                close(tag)
                continue
            if tag in CLOSED_BY_SAME and here.tag == tag or here.tag in CLOSED_BY_BLOCK and tag in BLOCKS:
                close(here.tag)
            if tag in VOID:
                continue
            if tag == "body":
                close("head")
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[4])) if found[4] else ""
            here = Element(tag, here, _mark(tag, names))
            here.parent.children.append(here)
            elements.append(here)
    add(html[at:])
    close_block()
    return elements, blocks


def _skip(elements: list[Element], blocks: list[Block]) -> int:
    """Pass marks on to the elements inside; the amount of prose that stays."""
    for one in elements:
        one.skipped = max(one.mark, one.parent.skipped) if one.parent else one.mark
    return sum(block.prose for block in blocks if not block.element.skipped)


def _choose(elements: list[Element], blocks: list[Block]) -> None:
    """Skip unwanted elements, but none that the article is in."""
    free = _skip(elements, blocks)
    lost = [block for block in blocks if block.element.skipped and block.prose]
    if not lost:
        return
    held: dict[int, int] = {}
    for block in blocks:
        for up in _around(block.element):
            held[id(up)] = held.get(id(up), 0) + block.prose
    # Doubtful marks say nothing if most of the text is under them: that of article and main elements, if there are any.
    framed = {id(block.element) for block in blocks if block.prose and any(up.tag in FRAMES for up in _around(block.element))}
    scope = [block for block in blocks if block.prose and (not framed or id(block.element) in framed)]
    doubtful = [block for block in scope if block.element.skipped == DOUBTFUL]
    if sum(block.prose for block in doubtful) > sum(block.prose for block in scope if not block.element.skipped):
        for block in doubtful:
            for up in _around(block.element):
                up.mark = WANTED
        free = _skip(elements, blocks)
    # Other marks do not count around a main element, nor around the longest article or a headline with most of the text.
    articles = [one for one in elements if one.tag == "article"]
    longest = max(articles, key=lambda one: held.get(id(one), 0), default=None)
    for one in elements:
        if one.skipped and (one.tag in ("main", "h1") or one is longest):
            for up in _around(one):
                amount = held.get(id(one if one is longest else up), 0)
                if one.tag == "main" or amount > free and (one is longest or up.mark < TAGGED):
                    up.mark = WANTED
    _skip(elements, blocks)


def _score(blocks: list[Block]) -> None:
    """Give every block's points to the elements around it."""
    for k, block in enumerate(blocks):
        here, text = block.element, block.text
        if here.skipped:
            continue
        here.blocks.append(k)
        points = 1 + text.count(",") + text.count("、") + min(len(text) // 100, 3)
        prose = here.tag in ("p", "pre", "td", "blockquote") or len(text) >= 80
        for level, up in enumerate(_around(here)):
            up.chars += len(text)
            up.link_chars += block.link_chars
            up.prose += block.prose
            if prose and level and level <= 3:
                up.points += points / level
            elif prose and not level and here.tag not in ("p", "td", "pre"):
                up.points += points


def _is_links(element: Element) -> bool:
    return element.tag not in TEXTUAL and element.link_chars > element.chars / 2


def _blocks(element: Element, best: Element) -> list[int]:
    """All blocks in the element but those of link lists; of ``best`` every block."""
    found, open_elements, path = [], [(element, False)], {id(up) for up in _around(best)}
    while open_elements:
        one, inside = open_elements.pop()
        inside = inside or one is best
        if inside or id(one) in path or not _is_links(one):
            found += one.blocks
            open_elements += [(child, inside) for child in one.children]
    return found


def _whole(best: Element) -> Element:
    """The article that the best element is a part of."""
    whole, framed = best, False
    for up in _around(best):
        if up.tag in FRAMES:
            whole, framed = up, True
        elif not framed and sum(child.prose > 0 and not _is_links(child) for child in up.children) > 1:
            whole = up
    return whole


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; empty if there is none."""
    elements, blocks = _tree(html or "")
    _choose(elements, blocks)
    _score(blocks)
    best, open_elements = elements[0], elements[:1]
    while open_elements:
        one = open_elements.pop()
        if one.worth() > best.worth() or one.worth() == best.worth() and one.worth() > 0 and one.parent is best:
            best = one
        open_elements += one.children
    whole = _whole(best)
    kept = _blocks(whole, best)
    for sibling in whole.parent.children if whole.parent else []:
        if sibling is not whole and (sibling.prose or sibling.tag in TEXTUAL) and sibling.link_chars <= sibling.chars / 2:
            kept += _blocks(sibling, best)
    return "\n\n".join(blocks[k].text for k in sorted(kept))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row, from the whole ``html``; a null page has an empty text."""
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, f"page_id {kind}, url string, text string, n_chars long")
