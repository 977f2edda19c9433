"""Main text of web pages, found with a style tree for every site.

The pages of a host are merged into one tree, whose nodes are element paths. A
node is important when its pages differ there. That is measured with the
entropy of what it holds: phrases (content) and the row of elements that it
stands in (presentation). Something on a few pages tells them apart; something
on most pages is part of the site's frame. Branches of low importance are
removed from every page. The same measure over all hosts is averaged in, which
settles hosts with few pages. Pages of a host with the same text count as one,
or a repeated article would look like a part of the frame.

Elements that can never hold an article, such as menus by their tag, are removed
as well. So are forms and elements with a class or id such as sidebar, unless they
are or hold the body, main or article element of a page: these are wrappers, and
only the style tree decides on them. Articles among comments or related pages
are no such elements.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valence.llm.words import text_slices
from valence.session import cut_lineage
from valence.sources.lexicon import bounded_broadcast

MIN_IMPORTANCE = 0.45
BROADCAST_HOSTS = 100_000

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)"
    r"(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PHRASE_END = re.compile(r"[.!?:;|·•–—]+\s+")

# What a page's text does not include, to tell which pages are copies.
NOT_TEXT = r"(?is)<!--.*?-->|<(script|style|template|noscript|svg)\b.*?</\1[^>]*>|<[^>]*>|\s+"

# Elements that hold code, settings or input fields instead of text.
UNREAD = {"script", "style", "template", "noscript", "textarea", "title", "select", "svg", "iframe", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
# An open element of the first kind ends where one of the second kind begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select"}
FRAME_TAGS = {"head", "nav", "footer", "aside", "button", "menu", "dialog"}
CONTENT_TAGS = {"html", "body", "main", "article"}
PART_WORDS = (r"area|bar|block|body|bottom|box|buttons?|container|content|form|group|inner|items?|left|links?|list|main|outer|page|panel|"
              r"posts?|right|row|section|site|slot|thread|top|unit|wrap|wrapper|\d+")
OTHERS_WORDS = "comments?|commentlist|related"
FRAME_WORDS = (rf"ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|menu|modal|nav\w*|newsletter|notices?|{OTHERS_WORDS}|"
               r"popup|promo\w*|share|sidebar|social|sponsor\w*|subscribe|toolbar|widget")


def _named(words: str) -> re.Pattern:
    """Finds a class or id made of at least one of ``words`` and else only of words for parts of a page."""
    return re.compile(rf"(?:^|\s)(?:(?:{PART_WORDS})[-_]+)*(?:{words})(?:[-_]+(?:{FRAME_WORDS}|{PART_WORDS}))*(?=\s|$)", re.I)


FRAME_NAMES = _named(FRAME_WORDS)
# Articles in such an element are comments and teasers, not the page's own.
OTHERS_NAMES = _named(OTHERS_WORDS)


class Element(NamedTuple):
    """An open element. ``row`` and ``inner`` number the rows of elements that it stands in and that it holds.

    ``path`` is a hash of the names from the page down to it. ``frame`` numbers
    the nearest frame element that it is or stands in. ``paragraph`` and ``item``
    are the places, among the open elements, of the paragraph and of the list
    item or table cell that it is or stands in. 0 stands for none.
    """

    name: str
    path: int
    row: int
    inner: int
    frame: int
    paragraph: int
    item: int
    in_article: bool


class Page:
    """The text blocks of a page in order: path, row of elements around it, text, and whether it is in a frame element."""

    def __init__(self, html: str):
        self._blocks: list[tuple[int, int, str, int]] = []
        self._frames = [(False, False, 0)]  # whether it is one, whether by name only, and the frame around it
        self.rows: list[list[str]] = [[]]
        self._open = [Element("", 0, 0, 0, 0, 0, 0, False)]
        self._names: Counter = Counter()
        self._text: list[str] = []
        at = 0
        while found := TAG.search(html, at):
            self._text.append(html[at : found.start()])
            at = found.end()
            name = (found["name"] or "").lower()
            if name in UNREAD and not found["end"]:
                over = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(html, at)
                at = over.end() if over else len(html)
            elif name and found["end"]:
                self._close(name)
            elif name:
                self._begin(name, found["attributes"])
        self._text.append(html[at:])
        self._end_block()
        framed: list[bool] = []
        for is_frame, _, around in self._frames:
            framed.append(is_frame or bool(framed) and framed[around])
        self.blocks = [(path, row, text, framed[frame]) for path, row, text, frame in self._blocks]

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._text)).split())
        self._text = []
        if text:
            around = self._open[-1]
            self._blocks.append((around.path, around.row, text, around.frame))

    def _begin(self, name: str, attributes: str) -> None:
        if name == "br":
            self._text.append(" ")
        if name in INLINE or name == "br":
            if name not in VOID:
                self._push(self._open[-1]._replace(name=name))
            return
        self._end_block()
        self._end_implied(name)
        around = self._open[-1]
        labels = " ".join(sorted("".join(m) for m in NAMES.findall(attributes))) if attributes else ""
        self.rows[around.inner].append(f"{name}.{labels}")
        if name not in VOID:
            frame = around.frame
            if name in CONTENT_TAGS:
                self._unframe_wrappers(frame)
            else:
                by_tag = name in FRAME_TAGS or name == "header" and not around.in_article
                if by_tag or name == "form" or labels and FRAME_NAMES.search(labels):
                    self._frames.append((True, not by_tag and not OTHERS_NAMES.search(labels), frame))
                    frame = len(self._frames) - 1
            place = len(self._open)
            item = place if name in ENDED_BY else 0 if name in SCOPES else around.item
            self._push(Element(name, _hash(f"{around.path}/{name}.{labels}"), around.inner, len(self.rows), frame,
                               place if name == "p" else 0, item, around.in_article or name == "article"))
            self.rows.append([])

    def _push(self, element: Element) -> None:
        self._open.append(element)
        self._names[element.name] += 1

    def _cut(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        self._names.subtract(element.name for element in self._open[place:])
        del self._open[place:]

    def _end_implied(self, name: str) -> None:
        """Close the paragraph, and the items of the innermost list or table, that end where ``name`` begins."""
        if self._open[-1].paragraph:
            self._cut(self._open[-1].paragraph)
        ended, item = 0, self._open[-1].item
        while item and name in ENDED_BY[self._open[item].name]:
            ended, item = item, self._open[item - 1].item
        if ended:
            self._cut(ended)

    def _unframe_wrappers(self, frame: int) -> None:
        """Elements around a page's content are no frame because of their name."""
        while frame:
            is_frame, by_name, around = self._frames[frame]
            self._frames[frame] = (is_frame and not by_name, by_name, around)
            frame = around

    def _close(self, name: str) -> None:
        if self._names[name] > 0:
            if name not in INLINE:
                self._end_block()
            self._cut(next(i for i in range(len(self._open) - 1, 0, -1) if self._open[i].name == name))


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def _features(page: Page) -> set[tuple[int, int]]:
    """(path, feature) pairs of a page: phrases and rows of elements, and 0 for the path itself."""
    found = set()
    rows: dict[int, int] = {}
    for path, row, text, _ in page.blocks:
        if row not in rows:
            rows[row] = _hash("row " + " ".join(page.rows[row]))
        found.update(((path, 0), (path, rows[row])))
        found.update((path, _hash(phrase)) for phrase in PHRASE_END.split(text) if phrase)
    return found


def frame_paths(pages: DataFrame, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """For every host, the paths whose branches are less important than ``min_importance``.

    ``pages`` has the columns host and html. Pages are counted per batch before
    anything is shuffled, so a host or a phrase on very many pages is no burden.
    Each of n pages with the same text counts as 1/n.
    """
    pages = pages.withColumn("content", F.xxhash64(F.regexp_replace("html", NOT_TEXT, "")))
    copies = pages.groupBy("host", "content").agg(F.count("*").alias("copies")).where("copies > 1")
    pages = pages.join(bounded_broadcast(cut_lineage(copies)), ["host", "content"], "left").select("host", "html", "copies")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html", 16 << 20):
            counted: Counter = Counter()
            for host, html, copies in zip(*(part.column(name).to_pylist() for name in ("host", "html", "copies"))):
                counted.update(dict.fromkeys(((host, *feature) for feature in _features(Page(html or ""))), 1 / (copies or 1)))
            hosts, paths, features = zip(*counted) if counted else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(paths, pa.int64()), pa.array(features, pa.int64()),
                 pa.array(counted.values(), pa.float64())], ["host", "path", "feature", "pages"])

    counted = pages.mapInArrow(count, "host string, path long, feature long, pages double")
    of_host = counted.repartition("path", "feature").groupBy("path", "feature", "host").agg(
        F.greatest(F.round(F.sum("pages")), F.lit(1.0)).alias("pages"))
    both = of_host.withColumn("all_pages", F.sum("pages").over(Window.partitionBy("path", "feature")))
    is_path = F.col("feature") == 0
    used = F.when(~is_path, F.col("pages"))
    nodes = both.groupBy("host", "path").agg(
        F.max(F.when(is_path, F.col("pages"))).alias("pages"), F.max(F.when(is_path, F.col("all_pages"))).alias("all_pages"),
        (F.sum(used * F.ln("pages")) / F.sum(used)).alias("spread"), (F.sum(used * F.ln("all_pages")) / F.sum(used)).alias("all_spread"))
    everywhere_entropy = F.when(F.col("all_pages") > 1, F.col("all_spread") / F.ln("all_pages")).otherwise(0.0)
    host_entropy = F.when(F.col("pages") > 1, F.col("spread") / F.ln("pages")).otherwise(everywhere_entropy)
    importance = 1 - (host_entropy + everywhere_entropy) / 2
    return nodes.where(importance < min_importance).groupBy("host").agg(F.collect_list("path").alias("frame"))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                      min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """The text of every page without the frame of its site: id, url and text, one row per input row.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space. A page without html or without
    text has an empty text. Pages without a url form a site of their own.
    """
    host = F.coalesce(F.lower(F.regexp_extract(pages[url_column], r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(pages[id_column].alias("id"), pages[url_column].alias("url"), pages[html_column].alias("html"), host.alias("host"))
    frames = bounded_broadcast(cut_lineage(frame_paths(rows.select("host", "html"), min_importance)), BROADCAST_HOSTS)
    id_type = pages.schema[id_column].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html", 16 << 20):
            texts = []
            for html, frame in zip(part.column("html").to_pylist(), part.column("frame").to_pylist()):
                frame = set(frame or ())
                texts.append(" ".join(text for path, _, text, framed in Page(html or "").blocks if not framed and path not in frame))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    joined = rows.join(frames, "host", "left").select("id", "url", "html", "frame")
    return joined.mapInArrow(extract, f"id {id_type}, url string, text string").toDF(id_column, url_column, "text")
