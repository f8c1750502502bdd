"""Main text of web pages.

The standard library's parser streams a page's events into blocks of text.
Each block counts as a line with a text-to-tag ratio: characters per tag.  The
ratios are smoothed with a Gaussian, so a short paragraph between long ones
counts as content, and a threshold splits the lines into two clusters.  The
content region is the article element that holds nearly all text of the upper
cluster, else the smallest section that holds all of it, widened to the content
container around it.  All its blocks are kept, short ones too, except those
that the page itself marks as something other than the article.  A mark around
the article itself, or around nearly all text of a page that names no article, is
a page wrapper's and does not count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 1.5  # of the Gaussian, in lines
SHARE = 0.8  # of the content cluster's text that an article element must hold to be the region

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SECTIONS = frozenset("article body div main section table tbody td".split())
BLOCKS = SECTIONS | frozenset(
    "address aside blockquote center dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr li menu nav ol p pre summary tfoot th thead tr ul".split()
)
WRAPPER_SHARE = 0.9
DENSE = 10  # characters per tag from which a block weighs in when marks are judged
# Elements whose text is never part of a page's prose, whatever they hold.
NEVER_TEXT = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
# Elements, roles and words in class or id that mark what is not part of an article.
OTHER_ELEMENTS = NEVER_TEXT | frozenset("aside dialog footer form menu nav".split())
OTHER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices notification pagination"
    " popup promo promoted promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe"
    " subscription toolbar widget".split()
)
CONTAINER_WORDS = frozenset("article content entry main post story".split())
PAGE_HEAD = frozenset("header masthead".split())  # these belong to the article when they lie inside it
# An element that may be left unclosed ends at these later starts.
ENDS = {
    "p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]),
}


@dataclass
class _Block:
    section: int  # innermost section around it, -1 for none
    mark: int  # innermost mark around it, -1 for none
    text: list[str] = field(default_factory=list)
    tags: int = 1
    other: bool = False


class _Page(HTMLParser):
    """Collects a page's blocks.

    ``open`` holds each open element's name, innermost section and innermost mark;
    ``marks`` holds for each mark the one around it and whether it always counts;
    ``sections`` holds each section's name and the one around it,
    and ``containers`` the sections that the page names as holding its content.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []
        self.names: Counter[str] = Counter()
        self.sections: list[tuple[str, int]] = []
        self.containers: set[int] = set()
        self.marks: list[tuple[int, bool]] = []
        self.wrappers: set[int] = {-1}  # marks that do not count
        self.articles: list[tuple[str, int, int]] = []  # name, section and surrounding mark of article and main elements
        self.blocks = [_Block(-1, -1)]

    def _around(self) -> tuple[int, int]:
        return self.open[-1][1:] if self.open else (-1, -1)

    def _close(self, i: int) -> None:
        self.names.subtract(name for name, _, _ in self.open[i:])
        del self.open[i:]

    @staticmethod
    def _words(attrs: list[tuple[str, str | None]]) -> set[str]:
        return set(re.findall("[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()))

    def _marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        given = {k: v or "" for k, v in attrs}
        words = set(re.findall("[a-z]+", f"{given.get('class', '')} {given.get('id', '')}".lower()))
        if (words | {tag}) & PAGE_HEAD and not (self.names["article"] or self.names["main"]):
            return tag not in ("body", "html", "article", "main")
        return (
            tag in OTHER_ELEMENTS
            or given.get("role", "").lower() in OTHER_ROLES
            or "hidden" in given
            or given.get("aria-hidden") == "true"
            or "display:none" in given.get("style", "").replace(" ", "").lower()
            or bool(words & OTHER_WORDS) and tag not in ("body", "html", "article", "main")
            or tag == "article" and not OTHER_WORDS.isdisjoint(given.get("class", "").lower().split())  # a comment or an advert
        )

    def _ignore(self, mark: int) -> None:
        """Let a mark and those around it not count, except where an element never holds prose."""
        while mark not in self.wrappers and not self.marks[mark][1]:
            self.wrappers.add(mark)
            mark = self.marks[mark][0]

    def judge_marks(self) -> None:
        """Decide which blocks are other than the article.

        Marks around the page's article or main element are on wrappers and don't
        count, if all of these elements are marked.  On a page without such an
        element, marks around nearly all dense text are on wrappers.
        """
        in_section, in_mark = [0] * (len(self.sections) + 1), [0] * (len(self.marks) + 1)
        for block in self.blocks:
            size = len(" ".join("".join(block.text).split()))
            if size >= DENSE * block.tags and not (block.mark >= 0 and self.marks[block.mark][1]):
                in_section[block.section] += size
                in_mark[block.mark] += size
        for inner, sizes in ((self.sections, in_section), (self.marks, in_mark)):
            for i in range(len(inner) - 1, -1, -1):  # what lies inside is numbered later
                around = inner[i][1] if inner is self.sections else inner[i][0]
                sizes[around] += sizes[i]
        articles = [(tag == "main", in_section[section], mark) for tag, section, mark in self.articles if in_section[section]]
        if articles:
            if all(mark >= 0 for _, _, mark in articles):
                self._ignore(max(articles)[2])
        else:
            for mark in range(len(self.marks)):
                if in_mark[mark] >= WRAPPER_SHARE * in_mark[-1] > 0:
                    self._ignore(mark)
        for block in self.blocks:
            block.other = block.mark not in self.wrappers

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if any(self.names[name] and tag in ends for name, ends in ENDS.items()):
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i][0]
                if tag in ENDS.get(name, ()):
                    self._close(i)
                if name in ENDS or name in SECTIONS:
                    break
        if tag not in VOID:
            section, mark = self._around()
            if tag in SECTIONS:
                self.sections.append((tag, section))
                section = len(self.sections) - 1
                if tag == "main" or tag != "body" and self._words(attrs) & CONTAINER_WORDS:
                    self.containers.add(section)
            if tag in ("article", "main"):
                self.articles.append((tag, section, mark))
            if not (mark >= 0 and self.marks[mark][1]) and self._marked(tag, attrs):
                self.marks.append((mark, tag in NEVER_TEXT))
                mark = len(self.marks) - 1
            self.open.append((tag, section, mark))
            self.names[tag] += 1
        if tag in BLOCKS or tag in OTHER_ELEMENTS:
            self.blocks.append(_Block(*self._around()))
        elif tag == "br":
            self.blocks[-1].text.append(" ")
        self.blocks[-1].tags += 1

    def handle_endtag(self, tag: str) -> None:
        if self.names[tag]:
            i = len(self.open) - 1
            while self.open[i][0] != tag:
                i -= 1
            self._close(i)
            if tag in BLOCKS or tag in OTHER_ELEMENTS:
                self.blocks.append(_Block(*self._around()))

    def handle_data(self, data: str) -> None:
        self.blocks[-1].text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, 0)


def _content_region(sections: list[tuple[str, int]], containers: set[int], blocks: list[_Block], sizes: np.ndarray) -> list[bool]:
    """For every section whether it lies in the content region; the last entry is for text outside all sections."""
    ratio = np.where([b.other for b in blocks], 0, sizes / np.array([b.tags for b in blocks]))
    reach = int(3 * SPREAD)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    smooth = np.convolve(np.pad(ratio, reach, "edge"), kernel / kernel.sum(), "valid")
    content = (smooth >= smooth.std()) & (ratio > 0)
    size = [0] * (len(sections) + 1)
    for i in np.flatnonzero(content).tolist():
        size[blocks[i].section] += int(sizes[i])
    for i in range(len(sections) - 1, -1, -1):  # a section is numbered after the one around it
        size[sections[i][1]] += size[i]
    articles = [i for i, (name, _) in enumerate(sections) if name == "article" and size[i] >= max(1, SHARE * size[-1])]
    if articles:
        region = articles[0]
    else:
        region = at = max((i for i in range(len(sections)) if size[i] == size[-1] > 0), default=-1)
        while at >= 0:
            if at in containers:
                region = at
            at = sections[at][1]
    inside = [region < 0] * (len(sections) + 1)
    for i, (_, around) in enumerate(sections):
        inside[i] = i == region or inside[around]
    return inside


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, one per line."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.judge_marks()
    found = [(b, " ".join("".join(b.text).split())) for b in page.blocks]
    found = [(b, text) for b, text in found if text]
    if not found:
        return ""
    inside = _content_region(page.sections, page.containers, [b for b, _ in found], np.array([len(text) for _, text in found]))
    return "\n".join(text for b, text in found if inside[b.section] and not b.other)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            texts = [main_text(html) for html in rows.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Main text of every page, read from its whole html.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out.  Character references are decoded,
    white space inside a block becomes one space, and blocks are joined by a
    line feed.  Returns one row per input row: the id and url columns and
    ``text``, which is empty where the html is null, empty or has no content.
    Pages are independent of each other, so nothing is shuffled.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_extract, f"id {kind}, url string, text string").toDF(id_column, url_column, "text")
