"""Main text of web pages by tag-path ratios.

All text under the same path of tags, such as body/article/p, is weighed
together: how much text and punctuation the path has for each place where it
occurs.  Menus and buttons are many places with little text; articles are few
places with much.  The ratios are smoothed along the page, so that a short
paragraph between long ones keeps up with them, and text and punctuation are
fused into one weight.  Paths above a threshold give the content nodes, and the
smallest element that encloses them all, or the article element around it, is
the core of the page.  Titles, introductions and short sections often stand
beside the core, so text around it is kept too, except for blocks that consist
of links: those are menus that nothing else marks.
"""

from __future__ import annotations

import bisect
import heapq
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
           "var", "wbr"}
# Elements that never hold article text.
_NEVER = {"script", "style", "noscript", "template", "head", "title", "button", "select", "textarea", "iframe", "object",
          "svg", "canvas", "audio", "video"}
# Elements that hold none either, unless a page puts most of its text in one: some wrap everything in a form or never
# close their nav.  A header is the article's own if it lies in the article.
_BESIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
# Words in class names and ids that name a page's furniture.
_FURNITURE = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
              "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar",
              "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "share",
              "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words that make a class name tell the page's state: "has-sidebar" is not a sidebar.
_STATES = {"has", "no", "not", "non", "with", "without", "open", "closed", "enabled", "disabled"}
_DISCUSSION = {"comment", "comments", "disqus", "replies"}
# An opening tag ends open elements of the same kind, up to the enclosing list or table.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_WORD = re.compile(r"\w")
_MARKS = re.compile(r"[.,;:!?¡¿。、，！？]")
_SMOOTHING = (0.25, 0.5, 0.25)
_THRESHOLD = 0.3

# Elements whose insides are told apart.
_ARTICLE, _MAIN, _H1, _H2 = 1, 2, 4, 8
_KINDS = {"article": _ARTICLE, "main": _MAIN, "h1": _H1, "h2": _H2}


class _Element:
    """An element of a page, linked to the one around it."""

    __slots__ = ("tag", "number", "last", "parent", "solid", "path", "kinds", "never", "furniture", "named")

    def __init__(self, tag: str, number: int, parent: _Element | None, path: int):
        self.tag, self.number, self.parent, self.path = tag, number, parent, path
        self.last = number      # the last element inside, by number
        self.solid = parent.solid if parent and tag in _INLINE else self    # the nearest that is no inline element
        self.kinds = _KINDS.get(tag, 0) | (parent.kinds if parent else 0)   # what it is or lies in
        self.never = False      # whether its text is never the article's
        self.named = False      # whether its name or kind tells that it is furniture
        self.furniture = parent.furniture if parent else None       # the nearest element so named

    def holds(self, other: _Element) -> bool:
        return self.number <= other.number <= self.last


class _Block(NamedTuple):
    """A piece of text without tags that end a line, and whether all of it is links."""

    element: _Element
    only_links: bool
    text: str


class _Blocks(HTMLParser):
    """Splits a page into blocks of text, each with the element that it lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths: dict[tuple[int, str], int] = {}
        self.root = _Element("", 0, None, -1)
        self.open = [self.root]
        self.tags: Counter[str] = Counter()     # of the open elements
        self.elements = 0
        self.discussions: set[_Element] = set()
        self.parts: list[str] = []
        self.in_link = False
        self.only_links = True      # of the current block
        self.blocks: list[_Block] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        only_links, self.only_links = self.only_links, True
        self.parts = []
        if text and not self.open[-1].never:
            self.blocks.append(_Block(self.open[-1], only_links, text))

    def close_up_to(self, tags: set[str], within: set[str]) -> None:
        if any(self.tags[tag] for tag in tags):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag in tags:
                    self.close_from(at)
                    return
                if self.open[at].tag in within:
                    return

    def close_from(self, at: int) -> None:
        for element in self.open[at:]:
            element.last = self.elements
            self.tags[element.tag] -= 1
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)
        if tag in _INLINE or tag in _VOID:
            if tag in ("br", "hr", "img"):
                self.parts.append(" ")
            if tag not in _VOID and (self._is_never_text(tag, attrs) or self._furniture_words(tag, attrs)) \
                    and not self.open[-1].never:
                self.end_block()
                self._push(tag, attrs)
            return
        self.end_block()
        if tag in ("body", "header", "main", "article", "div", "p", "h1"):
            self.close_up_to({"head"}, set())
        if tag in _ENDS:
            self.close_up_to(*_ENDS[tag])
        else:
            self.close_up_to({"p"}, {"td", "th", "li", "button", "table", "div", "section", "article"})
        self._push(tag, attrs)

    def _push(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.elements += 1
        parent = self.open[-1]
        path = parent.path if tag in _INLINE else self.paths.setdefault((parent.path, tag), len(self.paths))
        element = _Element(tag, self.elements, parent, path)
        element.never = parent.never or self._is_never_text(tag, attrs)
        words = self._furniture_words(tag, attrs)
        if words or tag in _BESIDE and not (tag == "header" and parent.kinds & (_ARTICLE | _MAIN)):
            element.furniture, element.named = element, True
            if not _DISCUSSION.isdisjoint(words):
                self.discussions.add(element)
        self.open.append(element)
        self.tags[tag] += 1
        if tag == "main" and not element.never:
            # Whatever lies around the page's main element is no furniture.
            element.furniture, around = None, parent.furniture
            while around:
                around.named = False
                self.discussions.discard(around)
                around = around.parent.furniture

    def _furniture_words(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """The words for furniture in the element's class names, id and role."""
        found: set[str] = set()
        if tag not in ("html", "body", "main", "article"):
            for name, value in attrs:
                if name in ("class", "id", "role"):
                    for words in (set(re.split(r"[^a-z]+", one)) for one in (value or "").lower().split()):
                        if _STATES.isdisjoint(words):
                            found |= words & _FURNITURE
        return found

    def _is_never_text(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", "main", "article"):
            return False
        return tag in _NEVER or any(
            name == "hidden" or name == "style" and "display:none" in (value or "").lower().replace(" ", "")
            for name, value in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.tags[tag] and (tag not in _INLINE or self.open[-1].tag == tag):
            self.end_block()
            self.close_up_to({tag}, set())

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.only_links and not self.in_link and _WORD.search(data):
            self.only_links = False

    def finish(self) -> None:
        self.close()
        self.end_block()
        self.close_from(0)


def _nearest_named(element: _Element) -> _Element | None:
    """The nearest element around that is still taken for furniture."""
    found = element.furniture
    while found and not found.named:
        found = found.parent.furniture
    element.furniture = found
    return found


def _without_furniture(page: _Blocks) -> list[_Block]:
    """The blocks outside of elements that are furniture by their name or kind.

    An element that holds most of the text, or of that in main and article elements,
    is no furniture, whatever its name.  Only discussions may well be longer
    than the article, so they are set aside before that.
    """
    blocks, own = page.blocks, []
    talk_ends = -1
    talks = []
    for talk in sorted(page.discussions, key=lambda element: element.number):
        if talk.number > talk_ends:     # not inside the one before
            talks.append(talk)
            talk_ends = talk.last
    starts = [talk.number for talk in talks]
    for block in blocks:
        at = bisect.bisect_right(starts, block.element.number) - 1
        if at < 0 or not talks[at].holds(block.element):
            own.append(block)
    if 10 * sum(len(block.text) for block in own) < sum(len(block.text) for block in blocks):
        own = blocks
    for kind in (_ARTICLE, _MAIN):
        own = [block for block in own if block.element.solid.kinds & kind] or own
    # Text outside of all furniture, and directly or anywhere inside each piece of it.
    left, direct = 0, Counter()
    for block in own:
        named = _nearest_named(block.element)
        if named:
            direct[named] += len(block.text)
        else:
            left += len(block.text)
    inside = Counter(direct)
    waiting = [(-named.number, named) for named in direct]
    heapq.heapify(waiting)
    while waiting:
        _, named = heapq.heappop(waiting)
        around = _nearest_named(named.parent)
        if around:
            if around not in inside:
                heapq.heappush(waiting, (-around.number, around))
            inside[around] += inside[named]
    # An element is looked at before those inside it, which hold no more.
    for named in sorted(inside, key=lambda element: (-inside[element], element.number)):
        if inside[named] <= left:
            break
        named.named = False
        left += direct[named]
    return [block for block in blocks if not _nearest_named(block.element)]


def _article(page: _Blocks, blocks: list[_Block], content: set[int]) -> list[str]:
    """The texts of the article whose content has the given paths."""
    found = [block.element.solid for block in blocks if block.element.path in content]
    first, last = min(found, key=lambda e: e.number), max(found, key=lambda e: e.number)
    core = first
    while not core.holds(last):
        core = core.parent.solid
    outermost = {}
    around = core
    while around:
        outermost[around.tag] = around
        around = around.parent
    core = outermost.get("article", core)
    # Text around the core belongs to the page's main element or, without one, to an article element only.
    around = page.root
    if "article" in outermost:
        around = core
    if "main" in outermost and outermost["main"].holds(core):
        around = outermost["main"]
    return [text for element, only_links, text in blocks
            if core.holds(element) or element.solid.kinds & _H1
            or around.holds(element) and (not only_links or element.solid.kinds & _H2)]


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one per line."""
    page = _Blocks()
    page.feed(html)
    page.finish()
    blocks = _without_furniture(page)
    if not blocks:
        return ""
    size, marks, places = defaultdict(int), defaultdict(int), defaultdict(int)
    for element, _, text in blocks:
        path = element.path
        size[path] += len(text)
        marks[path] += len(_MARKS.findall(text))
        places[path] += 1
    ratios = [(size[path] / places[path], marks[path] / places[path]) for path in (block.element.path for block in blocks)]
    before, at, after = _SMOOTHING
    smooth = [tuple(before * a + at * b + after * c for a, b, c in zip(left, own, right))
              for left, own, right in zip([ratios[0], *ratios], ratios, [*ratios[1:], ratios[-1]])]
    weight: dict[int, float] = defaultdict(float)
    for path, (text, punctuation) in zip((block.element.path for block in blocks), smooth):
        weight[path] = max(weight[path], text * (1 + punctuation))
    least = _THRESHOLD * max(weight.values())
    return "\n".join(_article(page, blocks, {path for path, most in weight.items() if most >= least}))


def extract_main_text(html: str | Column = "html") -> Column:
    """The main text of a page, without menus, adverts, forms and other furniture.

    Character references are decoded and white space inside a block becomes
    one space.  A null or empty page, or one without text, gives an empty text.
    Repeated rows get equal texts, and a table without rows stays without.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(F.col(html) if isinstance(html, str) else html, F.lit("")))
