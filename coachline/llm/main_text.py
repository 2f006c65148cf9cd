"""The main text of a web page, by composite text density.

A page's elements are scored by the characters they hold per tag, lowered by
the share of both that lies in links.  The scores of an element's children add
up to its density sum: high where many text-rich blocks stand side by side.
The element with the highest sum marks the main text.  The least density on the
path from the body down to it is the threshold for what stands around it.

If the marked element lies in an ``article`` or ``main`` element, that is the
text, as a whole.  If not, everything on the page is, except blocks that stay
below the threshold because they are mostly links, and copyright notices.

Menus, forms, notices and the like, known by element or class name, are left
out before scoring, so that a short article is not lost beside them.  What such
an element holds can show that it is none: the longest article of the page, the parts of a whole
page, or paragraphs in a form that has nothing to fill in.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from coachline.functions.workers import ship_with_job
from coachline.llm.tables import read

ship_with_job(__name__)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that hold no article text.
DROPPED = {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title",
}
#: Words in a class, id or role that say the same.
DROPPED_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sidebar", "social",
    "sponsored", "subscribe",
}
#: An open element (key) ends where one of these starts.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
}
ARTICLE = {"article", "main"}
#: What the last word of a name may say about a collection of what the word before it names.
COLLECTIONS = {
    "area", "bar", "block", "box", "buttons", "container", "form", "icons", "item", "items", "links", "list", "section",
    "signup", "slot", "unit", "widget", "wrap", "wrapper",
}
WITHIN_BLOCKS = INLINE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote", "td", "tr", "tbody"}
#: Elements that may wrap a whole page or article all the same.
WRAPPERS = {"aside", "dialog", "footer", "form", "menu", "nav"}
#: Words that tell of the page's layout when they stand before a dropped name.
LAYOUT = {"has", "no", "with", "without"}
NAME = re.compile(r"[A-Za-z]+")
#: What elements can hold: fields to fill in, parts of a whole page, paragraphs, headings, links.
FIELD, PART, PARAGRAPH, HEADING, LINK = 1, 2, 4, 8, 16
SHOWS = {
    **dict.fromkeys(("input", "textarea", "select", "button"), FIELD),
    **dict.fromkeys(("nav", "header", "footer", "aside", "article", "main"), PART),
    **dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6"), HEADING), "p": PARAGRAPH, "a": LINK,
}
COPYRIGHT = re.compile(r"\s*(?:©|\(c\)\s*\d{4}|copyright\s+(?:©|\(c\)|\d{4})|all rights reserved)", re.IGNORECASE)
UNFINISHED_TAG = re.compile(r"</?[A-Za-z][^<>]*\Z")


class Element:
    __slots__ = ("tag", "parent", "dropped", "linked", "first", "last", "chars", "tags", "link_chars", "link_tags", "children", "density", "total", "wraps", "held", "shows")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, linked: bool, first: int):
        self.tag, self.parent, self.dropped, self.linked, self.first = tag, parent, dropped, linked, first
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        #: Its number if it is left out for what it seems to be, and the characters in it, left out or not.
        self.wraps, self.held = 0, 0
        self.shows = SHOWS.get(tag, 0)
        self.children: list[Element] = []


class Page(HTMLParser):
    """The elements of a page and its text pieces in order; dropped elements leave no pieces.

    Elements whose number is in ``stay`` are not dropped for their kind or name.
    """

    def __init__(self, html: str, stay: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.stay, self.started = stay, 0
        #: Dropped elements whose contents show that they should not be.
        self.wrong: list[int] = []
        #: The longest article: its characters, and the dropped elements around it.
        self.article: tuple[int, list[int]] = (0, [])
        self.body = Element("body", None, False, False, 0)
        self.open = [self.body]
        self.feed(UNFINISHED_TAG.sub("", html))
        self.close()
        while self.open:
            self.end_element()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        block = tag not in INLINE
        if block:
            self.end_where(lambda open_: open_ == "p" and tag != "br" or tag in ENDED_BY.get(open_, ()), INLINE | {"p"} | set(ENDED_BY))
        parent = self.open[-1]
        if block and not parent.dropped:
            self.pieces.append(" ")
        self.started += 1
        seems = tag in WRAPPERS or self.named_dropped(attrs) or tag == "header" and not any(x.tag in ARTICLE for x in self.open)
        never = tag in DROPPED - WRAPPERS or self.hidden(attrs)
        dropped = parent.dropped or never or seems and self.started not in self.stay
        if tag in VOID:
            parent.tags += not parent.dropped
            parent.shows |= SHOWS.get(tag, 0)
            return
        own = Element(tag, parent, dropped, parent.linked or tag == "a", len(self.pieces))
        own.wraps = self.started if seems and dropped else 0
        own.held = -1 if never or parent.held < 0 else 0
        self.open.append(own)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def hidden(self, attrs: list[tuple[str, str | None]]) -> bool:
        return any(n == "hidden" or n == "style" and "display:none" in (v or "").replace(" ", "").lower() for n, v in attrs)

    def named_dropped(self, attrs: list[tuple[str, str | None]]) -> bool:
        return any(names_surroundings(name) for n, v in attrs if n in ("class", "id", "role") for name in (v or "").lower().split())

    def wrongly_dropped(self) -> frozenset[int]:
        """Dropped elements that are none of what they seem to be, and those around the longest article."""
        return frozenset(self.article[1] + self.wrong)

    def handle_endtag(self, tag: str) -> None:
        through = INLINE if tag in INLINE else None
        self.end_where(lambda open_: open_ == tag, through)

    def end_where(self, wanted, through: set[str] | None) -> None:
        """End the nearest open element that is wanted, and those inside it, past elements in ``through`` only."""
        for k in range(len(self.open) - 1, 0, -1):
            if wanted(self.open[k].tag):
                while len(self.open) > k:
                    self.end_element()
                return
            if through is not None and self.open[k].tag not in through:
                return

    def end_element(self) -> None:
        own = self.open.pop()
        own.last = len(self.pieces)
        if own.parent is not None and own.held > 0:
            own.parent.held += own.held
        if own.parent is not None:
            own.parent.shows |= own.shows
        if own.wraps and holds_text(own):
            self.wrong.append(own.wraps)
        if own.tag in ARTICLE and own.held > self.article[0]:
            self.article = own.held, [x.wraps for x in self.open if x.wraps]
        if own.dropped:
            return
        if own.tag not in INLINE:
            self.pieces.append(" ")
        if own.parent is not None:
            up = own.parent
            up.children.append(own)
            up.chars += own.chars
            up.tags += own.tags + 1
            up.link_chars += own.link_chars
            up.link_tags += own.link_tags + own.linked

    def handle_data(self, data: str) -> None:
        own = self.open[-1]
        size = len(data.strip())
        if own.held >= 0:
            own.held += size
        if not own.dropped:
            self.pieces.append(data)
            own.chars += size
            own.link_chars += size * own.linked

    def score(self) -> list[Element]:
        """All kept elements, parents first, with their densities and density sums."""
        order = [self.body]
        for own in order:
            order += own.children
        whole = self.body
        for own in reversed(order):
            own.density = density(own, whole.link_chars / max(1, whole.chars))
            own.total = sum(x.density for x in own.children) or own.density
        return order

    def text(self) -> str:
        order = self.score()
        best = max(order, key=lambda own: own.total)
        path = [best]
        while path[-1].parent is not None:
            path.append(path[-1].parent)
        least = min(x.density for x in path)
        whole = [x for x in path if x.tag in ARTICLE]
        chosen = whole[-1] if whole else next((x for x in path if x.tag not in WITHIN_BLOCKS), self.body)
        around = set(map(id, path[path.index(chosen) :]))
        kept = [not whole] * len(self.pieces)
        waiting = [(self.body, False)]
        while waiting:
            own, inside = waiting.pop()
            inside = inside or own is chosen and own is not self.body
            if whole:
                stays = own is chosen or own.tag in ARTICLE and own.density >= least and id(own) not in around
                if stays:
                    kept[own.first : own.last] = [True] * (own.last - own.first)
                    continue
            elif own.tag not in INLINE and id(own) not in around:
                links = own.density < least and 2 * own.link_chars > own.chars
                if links and not inside or self.is_notice(own):
                    kept[own.first : own.last] = [False] * (own.last - own.first)
                    continue
            waiting += [(x, inside) for x in own.children]
        return " ".join("".join(x if k else " " for x, k in zip(self.pieces, kept)).split())

    def is_notice(self, own: Element) -> bool:
        return all(x.tag in INLINE for x in own.children) and bool(COPYRIGHT.match("".join(self.pieces[own.first : own.last])))


def names_surroundings(name: str) -> bool:
    """Whether a class, id or role names an element that is not text: its last word does, or says that it collects such."""
    words = NAME.findall(name)
    while len(words) > 1 and words[-1] in COLLECTIONS:
        words.pop()
    return bool(words) and words[-1] in DROPPED_NAMES and not LAYOUT.intersection(words[:-1])


def holds_text(own: Element) -> bool:
    """Whether an element that seems to be a form or a page's header holds text of the page all the same."""
    if own.tag == "form":
        return bool(own.shows & PART or own.shows & PARAGRAPH and not own.shows & FIELD)
    return own.tag == "header" and own.parent.tag != "body" and own.shows & (HEADING | LINK) == HEADING


def density(own: Element, body_links: float) -> float:
    """Characters per tag, lowered by the links' share of both."""
    if not own.chars:
        return 0.0
    tags, links, link_tags = max(1, own.tags), max(1, own.link_chars), max(1, own.link_tags)
    base = math.log(own.chars / max(1, own.chars - own.link_chars) * own.link_chars + body_links * own.chars + math.e)
    ratio = own.chars / links * tags / link_tags
    return own.chars / tags * math.log(max(ratio, 1.0) + 1e-9) / math.log(base + 1) if ratio > 1 else 0.0


def extract(html: str | None) -> str:
    """Main text of a page with white space folded; empty for null, empty and text-free pages."""
    if not html:
        return ""
    page = Page(html)
    stay = page.wrongly_dropped()
    return (Page(html, stay) if stay else page).text()


def extract_columns(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array([extract(x.as_py()) for x in column], pa.string())


def main_texts(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each in the column ``into``, which replaces one of that name."""
    return pages.withColumn(into, arrow_udf(extract_columns, "string", ArrowUDFType.SCALAR_ITER)(html))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, without menus, adverts and other surroundings."""
    found = main_texts(read(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
