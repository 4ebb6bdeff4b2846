"""Main text of web pages by text-to-tag ratios.

A page is read as a stream of parser events and cut into lines, one per
block element. Lines of running text have many characters per tag, menus
and footers few (Weninger et al., "CETR - Content Extraction via Tag
Ratios", 2010). The ratios are smoothed with a Gaussian, split into two
clusters by a threshold, and the element that holds the text of the upper
cluster is the content region. All its lines are kept, short ones too,
except for elements that declare themselves as something else: navigation,
forms, adverts, reader comments. Such a label does not count where it would
take most of the text: containers of the text often carry one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.tokens import slices

TEXT_BYTES = 2 << 20

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
#: Elements whose content is never part of the text.
OUTSIDE = frozenset(
    """aside button canvas dialog footer head iframe menu nav noscript object script select style svg template
    textarea title""".split()
)
#: Words of class, id and role values that mark an element as something else than the text.
LABELS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie
    cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related
    replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
#: Readers may write more than the author, so these labels count unless they take nearly all of the text.
COMMENTS = frozenset("comment comments disqus replies".split())
_LABEL_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG_START = re.compile(r"<[A-Za-z/!?]")
REGIONS = ("article", "main")
#: Elements that can hold a whole text; lists, tables and quotations are parts of one.
CONTAINERS = frozenset("article body div main section".split())
#: An element that begins closes an open one of the same kind, unless one of these lies between.
CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
SCOPES = frozenset("article aside blockquote body div dl main ol section table ul".split())
SCOPE = "any scope"


class Lines(HTMLParser):
    """Collects the lines of a page with their tags and the elements that hold them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool]] = []  # tag, number, whether its text counts
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in the stack each tag is; scopes under SCOPE
        self.parents: list[int] = []
        self.tags_of: list[str] = []
        self.labels_of: list[frozenset[str]] = []
        self.lines: list[tuple[str, int, int]] = []  # text, tags, element
        self.parts: list[str] = []
        self.tags = 0

    def _push(self, tag: str, counts: bool) -> None:
        self.places[tag].append(len(self.stack))
        if tag in SCOPES:
            self.places[SCOPE].append(len(self.stack))
        self.stack.append((tag, len(self.parents) - 1, counts))

    def _last(self, tag: str) -> int:
        return self.places[tag][-1] if self.places[tag] else -1

    def _close(self, place: int) -> None:
        """Close the element at this place of the stack and all inside it."""
        for tag, _, _ in self.stack[place:]:
            self.places[tag].pop()
            if tag in SCOPES:
                self.places[SCOPE].pop()
        del self.stack[place:]

    def _open(self) -> tuple[int, bool]:
        return (self.stack[-1][1], self.stack[-1][2]) if self.stack else (-1, True)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        element, counts = self._open()
        if counts and text:
            self.lines.append((text, self.tags, element))
            self.tags = 0
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        labels, hidden = self._labels(tag, attrs), self._hidden(tag, attrs)
        if tag in INLINE and tag != "br" and not labels and not hidden:
            return
        if tag in VOID:
            if tag == "hr":
                self.end_line()
            return
        self.end_line()
        if tag in CLOSES:
            place = max(self._last(other) for other in CLOSES[tag].split())
            if place > self._last(SCOPE):
                self._close(place)
        parent, counts = self._open()
        inside = any(self.places[name] for name in REGIONS)
        if tag == "main":
            counts = True  # an element that was never closed must not hide the text
        elif tag in OUTSIDE or (tag == "header" and not inside) or hidden:
            counts = False
        self.parents.append(parent)
        self.tags_of.append(tag)
        self.labels_of.append(labels)
        self._push(tag, counts)

    def _labels(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        """Words by which an element declares itself as something else than the text."""
        values = [value or "" for name, value in attrs if name in ("class", "id", "role")]
        words = LABELS.intersection(w.lower() for value in values for w in _LABEL_PARTS.findall(value))
        if tag in ("html", "body", *REGIONS):
            return words & COMMENTS
        return words | {"form"} if tag == "form" else words

    def _hidden(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        return tag not in ("html", "body", *REGIONS) and any(
            name == "hidden"
            or (name == "aria-hidden" and value == "true")
            or (name == "style" and re.search(r"display\s*:\s*none", value or "", re.I))
            for name, value in attrs
        )

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        place = self._last(tag)
        if place > (self._last(SCOPE) if tag in CLOSES else -1):
            self.end_line()
            self._close(place)

    def handle_data(self, data: str) -> None:
        if self._open()[1]:
            self.parts.append(data)


def smoothed(ratios: np.ndarray, radius: int = 2) -> np.ndarray:
    """Ratios under a Gaussian as wide as ``radius`` lines; the ends use the lines there are."""
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / (radius / 2)) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel, "full")[radius : radius + len(ratios)]
    return np.convolve(ratios, kernel, "full")[radius : radius + len(ratios)] / weight


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the upper of two clusters of smoothed ratios."""
    values = smoothed(ratios)
    threshold = values.mean()
    for _ in range(20):
        upper = values >= threshold
        if upper.all() or not upper.any():
            break
        middle = (values[upper].mean() + values[~upper].mean()) / 2
        if middle == threshold:
            break
        threshold = middle
    return values >= min(threshold, values.max())


def _content(lines: list[tuple[str, int, int]]) -> tuple[list[int], list[bool]]:
    """Characters of each line, and whether it belongs to the content cluster."""
    size = np.array([len(text) for text, _, _ in lines])
    return size.tolist(), content_lines(size / np.array([max(tags, 1) for _, tags, _ in lines])).tolist()


def _held(page: Lines, lines: list[tuple[int, int]], closed: str = "") -> list[int]:
    """Characters of the (element, characters) lines in each element; those in ``closed`` elements count nowhere.

    Elements are numbered in page order, so parents come before their
    children. The last item, at -1, stands for what no element holds.
    """
    held = [0] * (len(page.parents) + 1)
    for element, n in lines:
        held[element] += n
    for e in range(len(page.parents) - 1, -1, -1):
        if page.tags_of[e] == closed:
            held[e] = 0
        held[page.parents[e]] += held[e]
    return held


def _within(page: Lines, marked: list[bool], closed: str = "") -> list[bool]:
    """Whether each element is marked or inside a marked one, looking no further up than ``closed`` elements."""
    out = [*marked, False]
    for e, parent in enumerate(page.parents):
        out[e] = page.tags_of[e] != closed and (out[e] or out[parent])
    return out


def _without_labelled(page: Lines) -> list[tuple[str, int, int]]:
    """The lines outside elements that declare themselves as something else.

    A label does not count on an element that holds most of the content
    cluster's text, nor on smaller ones that hold most of it together. The
    tags of lines that go count for the next line.
    """
    if not any(page.labels_of):
        return page.lines
    size, content = _content(page.lines)
    chosen = [(element, n) for (_, _, element), n, text in zip(page.lines, size, content, strict=True) if text]
    total = sum(n for _, n in chosen)

    def most(n: int, label: str) -> bool:
        return n > (0.9 if label in COMMENTS else 0.5) * total

    # Labels reach down to the lines of an element, but not into <main>.
    held = _held(page, chosen, closed="main")
    left = [frozenset(w for w in labels if not most(n, w)) for labels, n in zip(page.labels_of, held, strict=False)]
    around = [frozenset()] * (len(left) + 1)
    for e, words in enumerate(left):
        if page.tags_of[e] != "main":
            above = around[page.parents[e]]
            around[e] = above if words <= above else above | words
    together: Counter[str] = Counter()
    for element, n in chosen:
        together.update(dict.fromkeys(around[element], n))
    other = {w for w in together.keys() | frozenset().union(*left) if not most(together[w], w)}
    gone = _within(page, [not other.isdisjoint(words) for words in left], closed="main")
    out, carried = [], 0
    for text, tags, element in page.lines:
        if not gone[element]:
            out.append((text, tags + carried, element))
            carried = 0
        else:
            carried += tags
    return out


def extract(html: str, share: float = 0.7) -> str:
    """The blocks of the main text, joined by empty lines; empty if there is none."""
    page = Lines()
    last = html.rfind(">") + 1
    unfinished = _TAG_START.search(html, last)  # a tag that the page breaks off in is no text
    page.feed(html[: unfinished.start()] if unfinished else html)
    page.close()
    page.end_line()
    lines = _without_labelled(page) if page.lines else []
    if not lines:
        return ""
    size, content = _content(lines)

    chosen = [(element, n) for (_, _, element), n, text in zip(lines, size, content, strict=True) if text]
    held = _held(page, chosen)
    region = [tag in REGIONS for tag in page.tags_of]
    around = _within(page, region)
    regions = [e for e, is_region in enumerate(region) if is_region and held[e] and not around[page.parents[e]]]
    if regions:
        most = max(held[e] for e in regions)
        inside = {e for e in regions if held[e] >= (1 - share) * most}
    else:
        total = sum(n for _, n in chosen)
        whole = [e for e, tag in enumerate(page.tags_of) if held[e] == total and tag in CONTAINERS]
        inside = {max(whole)} if whole else set()  # the innermost has the highest number
    kept = _within(page, [e in inside for e in range(len(region))])
    return "\n\n".join(text for text, _, element in lines if not inside or kept[element])


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "html", TEXT_BYTES):
        texts = [extract(html.as_py() or "") for html in part.column("html")]
        rows = {"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())}
        yield pa.RecordBatch.from_pydict(rows)


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page.

    A null or empty page has an empty text. Character references are
    decoded, white space within a block is one space, and blocks are joined
    by two line breaks in page order. Repeated rows each come back; columns
    other than page_id, url and html are ignored.
    """
    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(_text_rows, "page_id long, url string, text string")
