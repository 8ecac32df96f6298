"""Main text of web pages by scoring their element tree.

Elements that seldom hold an article, such as menus, footers, forms and adverts,
are told by tag, role or name.  They are dropped unless the article is inside: one
that holds the page's only article element, or nearly all of its prose, stays.  Each
remaining paragraph earns points for its length and commas and passes them to its
ancestors, less to distant ones; text that stands in a container without a
paragraph of its own counts as one.  The points of a container are discounted by the
share of its text that is links.  The best container is kept together with what stands
beside it and scores well itself or reads like prose.

A null or empty page has an empty text.  Broken markup is read as browsers do in
the common cases: a new paragraph ends an open one, a closing tag without its
opening tag is ignored, and a tag cut off by the end of the page is dropped.  Repeated
pages get the same text each time, an empty table gives no rows, and other columns are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.DOTALL
)
CUT_OFF_TAG = re.compile(r"<[/!a-zA-Z][^>]*\Z")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

RAW = set("script style textarea title noscript template iframe xmp".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = RAW | set("head button select svg canvas object audio video".split())
SUSPECT = set("nav footer aside form dialog menu".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Words in the class, id or role of elements that seldom hold an article.
SUSPECT_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent"
    " notice alert popup modal dialog newsletter subscribe subscription signup login search menu nav navbar navigation"
    " breadcrumb breadcrumbs pagination pager toolbar sidebar widget complementary contentinfo related recommended"
    " recommendations share sharing social footer masthead".split()
)
#: The same for readers' comments, which may be longer than the article.
COMMENT_NAMES = set("comment comments respond replies disqus".split())
#: A name with one of these tells what a page has, as in "has-sidebar", and not what the element is.
STATES = set("has no with without open closed enabled disabled".split())
#: How many times the rest of the page's prose a suspect element must hold to stay.
MOST = 4
ARTICLES = {"article", "main"}
#: Fewest characters of a text without a paragraph that earns points.
LOOSE_CHARS = 25
PARAGRAPHS = set("p pre td blockquote li dd h1 h2 h3 h4 h5 h6".split())
#: An opening tag ends open elements of these tags, up to the nearest container named second.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}


@dataclass(eq=False)
class Element:
    """An element with its texts and children in page order."""

    tag: str
    parent: Element | None = None
    dropped: bool = False
    suspect: bool = False
    comments: bool = False
    parts: list[str | Element] = field(default_factory=list)
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0


def _element(tag: str, attributes: str, parent: Element) -> Element:
    """A new element, with what its tag and names tell of it."""
    element = Element(tag, parent, parent.dropped or tag in DROPPED)
    names = set()
    for found in NAMES.findall(attributes):
        for name in "".join(found).split():
            words = {word.lower() for word in NAME_PART.findall(name)}
            if STATES.isdisjoint(words):
                names |= words
    element.comments = not COMMENT_NAMES.isdisjoint(names)
    if tag == "header" or "header" in names and tag not in ARTICLES:
        while parent and parent.tag not in ARTICLES:
            parent = parent.parent
        element.suspect = parent is None
    else:
        element.suspect = tag in SUSPECT or tag not in ARTICLES and not SUSPECT_NAMES.isdisjoint(names)
    return element


def _closed(open_: Element, tag: str) -> Element:
    """The element that a new ``tag`` belongs to, after what it ends."""
    ended, within = ENDS.get(tag, (set(), set()))
    at, parent = open_, open_
    while at.parent and at.tag not in within:
        if at.tag in ended or at.tag == "p":
            parent = at.parent
        elif at.tag not in INLINE and not ended:
            break
        at = at.parent
    return parent


def parse(html: str) -> Element:
    """The element tree of a page, without the content of raw elements."""
    root = open_ = Element("html")
    at, last = 0, html.rfind(">") + 1  # no tag ends behind the last ">"
    while True:
        tag = TAG.search(html, at, last)
        text = html[at : tag.start()] if tag else CUT_OFF_TAG.sub("", html[at:])
        if text and not open_.dropped:
            open_.parts.append(unescape(text))
        if not tag:
            return root
        at = tag.end()
        if tag[2] is None:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                return root  # a comment that never ends
            continue
        name = tag[2].lower()
        if tag[1]:
            element = open_
            while element.parent and element.tag != name and not (name in INLINE and element.tag not in INLINE):
                element = element.parent
            if element.tag == name and element.parent:
                open_ = element.parent
        elif name in VOID:
            open_.parts.append(" ")
        elif name not in ("html", "body"):
            if name not in INLINE:
                open_ = _closed(open_, name)
            element = _element(name, tag[3], open_)
            open_.parts.append(element)
            if name in RAW:
                end = re.compile(rf"</{name}[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            else:
                open_ = element


def _prose(element: Element) -> int:
    """Characters that are not in links."""
    return element.chars - element.link_chars


def _drop_suspects(root: Element) -> None:
    """Drop suspect elements and comments, but not around the article."""
    while True:
        suspects, outside, stack = [], 0, [root]
        articles = False
        while stack:
            element = stack.pop()
            if element.suspect or element.comments:
                suspects.append(element)
                continue
            articles = articles or element.tag in ARTICLES and element.chars > 0
            children = [x for x in element.parts if isinstance(x, Element) and not x.dropped]
            outside += _prose(element) - sum(map(_prose, children))
            stack += children
        likely = max((x for x in suspects if not x.comments), key=_prose, default=None)
        if articles or likely is None or not (
            _prose(likely) > MOST * outside or any(x.tag in ARTICLES and x.chars for x, done in _walk(likely) if not done)
        ):
            break
        likely.suspect = False
    for element in suspects:
        element.dropped = True


def _walk(root: Element) -> Iterator[tuple[Element, bool]]:
    """Each kept element twice: before its children and after them."""
    stack = [(root, False)]
    while stack:
        element, done = stack.pop()
        yield element, done
        if not done:
            stack.append((element, True))
            stack += ((x, False) for x in reversed(element.parts) if isinstance(x, Element) and not x.dropped)


def _measure(root: Element) -> None:
    """Text lengths of all elements."""
    for element, done in _walk(root):
        if done:
            children = [x for x in element.parts if isinstance(x, Element) and not x.dropped]
            element.chars = sum(len(x.strip()) for x in element.parts if isinstance(x, str)) + sum(x.chars for x in children)
            element.link_chars = element.chars if element.tag == "a" else sum(x.link_chars for x in children)


def _score(root: Element) -> None:
    """Points that paragraphs, and texts without one, pass to their ancestors."""
    commas: dict[Element, int] = {}
    for element, done in _walk(root):
        if not done:
            continue
        texts = [x for x in element.parts if isinstance(x, str)]
        children = [x for x in element.parts if isinstance(x, Element) and not x.dropped]
        loose = [x for x in children if x.tag in INLINE]
        own = sum(x.count(",") for x in texts) + sum(commas[x] for x in loose)
        commas[element] = own + sum(commas[x] for x in children if x.tag not in INLINE)
        if element.tag in PARAGRAPHS and element.chars:
            points, ancestor = 1 + commas[element] + min(element.chars / 100, 3), element.parent
        elif element.tag not in INLINE and (chars := sum(len(x.strip()) for x in texts) + sum(map(_prose, loose))) >= LOOSE_CHARS:
            points, ancestor = 1 + own + chars / 100, element
        else:
            continue
        share = 1.0
        while ancestor and share > 0.1:
            ancestor.points += points * share
            ancestor, share = ancestor.parent, share / 2


def _worth(element: Element) -> float:
    """Points less the share of link text; an article element is one by its author's word."""
    return (element.points + 25 * (element.tag in ARTICLES)) * (1 - element.link_chars / max(element.chars, 1))


def _blocks(element: Element) -> Iterator[str]:
    """Texts between the borders of block elements, with single spaces."""
    text: list[str] = []
    stack: list[str | Element | None] = [element]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            text.append(part)
            continue
        if part is None or part.tag not in INLINE:
            if block := " ".join("".join(text).split()):
                yield block
            text = []
        if part is not None and not part.dropped:
            if part.tag not in INLINE:
                stack.append(None)
            stack += reversed(part.parts)
    if block := " ".join("".join(text).split()):
        yield block


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block."""
    if not html:
        return ""
    root = parse(html)
    _measure(root)
    _drop_suspects(root)
    _measure(root)
    _score(root)
    best = max((x for x, done in _walk(root) if not done and x.tag not in INLINE and x.tag not in PARAGRAPHS), key=_worth)
    return "\n".join(_blocks(_with_siblings(best)))


def _with_siblings(best: Element) -> Element:
    """The best container, and what stands beside it and belongs to the article."""
    if not best.parent:
        return best
    enough = max(10.0, _worth(best) / 5)
    kept, loose = Element("div"), []

    def add_loose() -> None:
        """Keep a run of text beside an element that is no article by its author's word, unless it is links."""
        inline = [x for x in loose if isinstance(x, Element)]
        chars = sum(len(x.strip()) for x in loose if isinstance(x, str)) + sum(x.chars for x in inline)
        if best.tag not in ARTICLES and sum(x.link_chars for x in inline) <= chars / 4:
            kept.parts.extend(loose)
        loose.clear()

    for part in best.parent.parts:
        if isinstance(part, str) or part.tag in INLINE and not part.dropped:
            loose.append(part)
            continue
        add_loose()
        if not part.dropped and (
            part is best or _worth(part) >= enough
            or part.tag in PARAGRAPHS and best.tag not in ARTICLES and part.link_chars <= part.chars / 4
        ):
            kept.parts.append(part)
    add_loose()
    return kept


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length in characters."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(map(main_text, batch["html"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
