"""Main text of web pages by line-block distribution.

A page is stripped to lines of text, one for each block of markup.  The text lengths of a sliding
window of lines rise sharply where the article begins (surge) and fall to nothing where it ends
(dive).  The heaviest stretches between are the article's core, and the container around them adds its
short lines: headings, bylines, brief paragraphs.

Markup never decides on headings, paragraphs or words within a line.  What cannot be article text (scripts,
menus, footers, forms, hidden elements) goes with its element.  A container named for adverts, notices or reader
comments goes too; one with a name that an article may use as well ("search", "related") stays if a window of its
lines holds as much text outside links as a surge.

NULL and empty pages, and pages without text, give an empty text.  Repeated pages are read alike.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
SURGE_CHARS = 86

# Elements whose content is not shown as text, up to the next closing tag whatever stands between.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
# Elements that hold something other than the article; those of the second list stand within a line.
SKIPPED = frozenset("head nav header footer aside form dialog menu".split())
SKIPPED_INLINE = frozenset(
    "button select option datalist noscript template svg object audio video canvas map annotation annotation-xml".split())
# Those that lie beside an article; what else is skipped may interrupt one.
SEPARATE = frozenset("nav header footer aside".split())
INLINE = SKIPPED_INLINE | frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr "
    "math semantics mrow mi mo mn ms mtext mspace mstyle msup msub msubsup mfrac msqrt mroot mover munder munderover "
    "mtable mtr mtd mpadded mphantom menclose mmultiscripts mprescripts".split())
SPACES = frozenset("br td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
WHOLE = frozenset("article main".split())
CONTAINERS = frozenset("div section ul ol dl table details".split())

# Words in the class, id or role of a container: never article text, or perhaps not.
NEVER = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr newsletter "
    "comment comments replies respond disqus sidebar breadcrumb breadcrumbs footer masthead navbar contentinfo complementary".split())
PERHAPS = frozenset(
    "banner nav navigation menu notice notices alert popup modal dialog subscribe subscription signup login reply share sharing "
    "social related recommended widget toolbar pagination pager search".split())
# Words that only say where or how something stands: "comment-list" means comments, "share-price" no sharing.
LAYOUT = frozenset(
    "area article articles bar blog block bottom box button buttons col column container content entry footer form global group header "
    "icon icons inner item items left link links list main outer page panel post posts right row section site slot story text "
    "top unit wrap wrapper".split())

TAG = re.compile(
    r"""<(?:!--(?P<comment>)|(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)"""
    r"""(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|[!?/][^>]*+>)""")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?+""")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)


@lru_cache(maxsize=10_000)
def _named_for(names: str) -> str:
    """"never", "perhaps" or "": what the names of a container say about article text in it."""
    found = ""
    for name in re.sub("([a-z])([A-Z])", r"\1-\2", names).lower().split():
        words = {word for word in re.split("[^a-z]+", name) if word}
        if words <= NEVER | PERHAPS | LAYOUT:
            if words & NEVER:
                return "never"
            found = "perhaps" if words & PERHAPS else found
    return found


def _verdict(name: str, attributes: str) -> str:
    """"never" for an element that can't hold article text, "perhaps" if its text has to tell, else ""."""
    if name in SKIPPED or name in SKIPPED_INLINE:
        return "never"
    if not attributes:
        return ""
    given = {key.lower(): value.strip("\"'") for key, value in ATTRIBUTE.findall(attributes)}
    if "hidden" in given or given.get("aria-hidden", "").lower() == "true" or NO_DISPLAY.search(given.get("style", "")):
        return "never"
    if name not in CONTAINERS:
        return ""
    return _named_for(" ".join(given.get(key, "")[:500] for key in ("class", "id", "role")))


class Lines:
    """The page's text lines in order, how much of each stands outside links, and the line ranges of its containers.

    An empty line stands for an element without text; markup between two texts makes none.
    """

    def __init__(self, page: str):
        self.texts: list[str] = []
        self.unlinked: list[int] = []
        self.containers: list[tuple[int, int]] = []
        self.articles: list[tuple[int, int]] = []
        self._parts: list[str] = []
        self._links = self._linked = 0
        self._read(page)

    def _add(self, text: str) -> None:
        self._parts.append(text)
        self._linked += len(text) * (self._links > 0)

    def _end(self, gap: bool = False) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        if text or gap:
            self.texts.append(text)
            self.unlinked.append(max(0, len(text) - self._linked))
        self._parts.clear()
        self._linked = 0

    def _close(self, start: int, name: str, doubtful: bool) -> None:
        stop = len(self.texts)
        if name in WHOLE:
            self.articles.append((start, stop))
        else:
            self.containers.append((start, stop))
        holds_article = bool(self.articles) and self.articles[-1][0] >= start
        if doubtful and not holds_article and not text_blocks(self.unlinked[start:stop], SURGE_CHARS):
            self.texts[start:stop] = [""] * (stop - start)

    def _read(self, page: str) -> None:
        lower = page.lower()
        if len(lower) != len(page):  # a few capitals have longer small forms
            lower = re.sub("[A-Z]+", lambda m: m[0].lower(), page)
        last_close: dict[str, int] = {}

        def closes_later(name: str, at: int) -> bool:
            if name not in last_close:
                last_close[name] = lower.rfind(f"</{name}")
            return last_close[name] >= at

        at, skipped, depth, by_name, empty = 0, "", 0, False, False
        opened: dict[str, list[tuple[int, bool]]] = {name: [] for name in CONTAINERS | WHOLE}
        # Up to the last ">" every tag that opens also ends, so no stretch is searched again and again: a quote
        # that isn't closed by then is a plain character.
        last = page.rfind(">") + 1
        while tag := TAG.search(page, at, last):
            if not skipped:
                self._add(page[at : tag.start()])
            at = tag.end()
            if tag["comment"] is not None:
                end = page.find("-->", at)
                at = end + 3 if end >= 0 else len(page)
                continue
            if tag["name"] is None:
                continue
            name, closing = tag["name"].lower(), bool(tag["close"])
            if not closing and name in RAW:
                at = lower.find(f"</{name}", at) if closes_later(name, at) else len(page)
                continue
            if skipped and not closing and (
                    name == skipped == "p" or by_name and name in WHOLE and not any(opened[n] for n in WHOLE)):
                skipped = ""  # a paragraph ends where the next one begins; and this container wraps the article
            if skipped:
                if name == skipped:
                    depth += -1 if closing else 1
                    if not depth or not closes_later(name, at):
                        skipped = ""
                continue
            verdict = "" if closing or name in VOID or name in WHOLE else _verdict(name, tag["attributes"])
            if verdict == "never" and closes_later(name, at):
                if name not in INLINE:
                    self._end()
                for _ in range(WINDOW * (name in SEPARATE)):
                    self._end(gap=True)
                skipped, depth, by_name, empty = name, 1, name in CONTAINERS, False
            elif name in SPACES:
                self._add(" ")
            elif name == "a":
                self._links = max(0, self._links + (-1 if closing else 1))
            elif name not in INLINE:
                self._end(gap=closing and empty)
                empty = not closing
                if name in opened:
                    if not closing:
                        opened[name].append((len(self.texts), verdict == "perhaps"))
                    elif opened[name]:
                        start, doubtful = opened[name].pop()
                        self._close(start, name, doubtful)
        if not skipped:
            self._add(page[at:])
        self._end()
        for name, left in opened.items():
            for start, doubtful in reversed(left):
                self._close(start, name, doubtful)


def text_blocks(lengths: list[int], surge: int) -> list[tuple[int, int]]:
    """The line ranges from each surge to the dive after it.

    A range opens where the next ``WINDOW`` lines hold ``surge`` characters or more, and closes
    where they hold none.
    """
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]
    found, start = [], None
    for i, total in enumerate(sums):
        if start is None and total >= surge and lengths[i]:
            start = i
        elif start is not None and not total:
            found.append((start, i))
            start = None
    return found if start is None else [*found, (start, len(lengths))]


def main_text(page: str) -> str:
    """The article of one page: its blocks in page order, joined by an empty line."""
    lines = Lines(page)
    lengths = list(map(len, lines.texts))
    articles = [(a, b) for a, b in lines.articles if any(lengths[a:b])]
    if articles:  # text beside them is none of the article, however long
        inside = bytearray(len(lengths))
        for a, b in articles:
            inside[a:b] = b"\1" * (b - a)
        lengths = [length * within for length, within in zip(lengths, inside)]
    most = max((sum(lengths[i : i + WINDOW]) for i in range(len(lengths))), default=0)
    ranges = text_blocks(lengths, max(1, min(SURGE_CHARS, most)))
    heaviest = max((sum(lengths[a:b]) for a, b in ranges), default=0)
    heavy = [(a, b) for a, b in ranges if 3 * sum(lengths[a:b]) >= heaviest]
    kept = set()
    for a, b in heavy:
        kept.update(range(a, b))
    if articles:  # the whole of each article that holds some of the core
        for a, b in articles:
            if not kept.isdisjoint(i for i in range(a, b) if lengths[i]):
                kept.update(range(a, b))
    elif heavy:  # the smallest container around all of the core
        first, stop = heavy[0][0], max(i for i in range(*heavy[-1]) if lengths[i]) + 1
        around = [(b - a, a, b) for a, b in lines.containers if a <= first and stop <= b]
        _, low, high = min(around, default=(0, first, stop))
        for a, b in ranges:
            if low <= a < high:
                kept.update(range(a, b))
    return "\n\n".join(lines.texts[i] for i in sorted(kept) if lengths[i])


def extracted(page: Column) -> Column:
    """The main text of a column of pages, given as bytes."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text((p.as_py() or b"").decode("utf-8", "replace")) for p in pages], pa.string())

    return texts.asNondeterministic()(page)
