"""Main text of web pages by scoring the tree of their elements.

Every paragraph earns points for its length and its commas and passes them on
to its ancestors, less with each step up.  A container's points are discounted
by the share of its text that lies in links.  An article element around the best
container is kept, with those siblings that score well themselves or read like
prose.  Without one, the article may be spread over several containers: all text
beside the best one is kept that is neither surroundings nor mostly links.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose start ends an open element of the same kind.
SELF_CLOSING = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
SCOPES = frozenset("html body table ul ol dl menu select article section div main".split())
# Never part of the main text.
DROPPED_TAGS = frozenset(
    "script style noscript template head title nav header footer aside form button select textarea "
    "input iframe object svg canvas dialog menu".split()
)
ARTICLES = ("article", "main")
# Names of the readers' part of a page, which can be longer than the article.
REPLIES = frozenset("comment comments disqus disqus_thread replies respond".split())
# Words of class, id and role values that mark what surrounds an article.
DROPPED_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer header login masthead menu menubar "
    "modal nav navbar navigation newsletter notice notices pagination paywall popup promo promotion "
    "related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PROSE_CHARS, PROSE_LINKS = 80, 0.25
SIBLING_SHARE = 0.2
MOSTLY = 0.5  # share of links from which a block is a list of links


class Element:
    """One element: its tag, its children (elements and strings) and its points."""

    __slots__ = ("children", "dropped", "linked", "names", "parent", "points", "size", "tag")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list = []
        self.names = ""  # class, id and role, where they may mark surroundings
        self.points = 0.0
        self.size = self.linked = 0


def _is_hidden(attributes: list[tuple[str, str | None]]) -> bool:
    return any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attributes)


def _surrounding_names(attributes: list[tuple[str, str | None]]) -> str:
    """Class, id and role if one of their words marks surroundings, else nothing."""
    names = " ".join(value for name, value in attributes if name in ("class", "id", "role") and value)
    return names if any(part.lower() in DROPPED_WORDS for part in _NAME_PART.findall(names)) else ""


class TreeBuilder(HTMLParser):
    """Builds the tree; unclosed elements end where a browser would end them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        self.named = False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._close_until({"p"}, SCOPES | {"button"})
        if tag in SELF_CLOSING:
            self._close_until(SELF_CLOSING[tag], {"table", "ul", "ol", "dl", "select"})
        element = Element(tag, self.open, self.open.dropped or tag in DROPPED_TAGS)
        if attrs and not element.dropped and tag not in ("html", "body", *ARTICLES):
            element.dropped = _is_hidden(attrs)
            element.names = _surrounding_names(attrs)
            self.named = self.named or bool(element.names)
        self.open.children.append(element)
        if tag not in VOID:
            self.open = element

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close_until({tag}, {"table"} if tag not in ("table", *SCOPES) else set())

    def handle_data(self, data):
        self.open.children.append(data)

    def _close_until(self, tags: set[str], scope: Iterable[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``scope`` lies between."""
        element = self.open
        while element.parent is not None:
            if element.tag in tags:
                self.open = element.parent
                return
            if element.tag in scope:
                return
            element = element.parent


def _in_order(root: Element) -> list[Element]:
    """The kept elements under ``root``, each before its children."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        found.append(element)
        waiting += [x for x in reversed(element.children)
                    if isinstance(x, Element) and not x.dropped]
    return found


def _drop_named(root: Element) -> None:
    """Drop the elements whose names mark surroundings, unless they hold the article.

    A wrapper may be named for what stands beside the article (``has-sidebar``).  It
    stays if it holds an article or main element of some length, compared with the
    page's longest, or most of the page's text.  Text counts outside links and readers'
    comments; where there is an article or main element, in paragraphs only.
    """
    elements = _in_order(root)
    apart, paragraphs = set(), set()
    for element in elements:
        if element.parent in apart or element.tag == "a" or (
            element.names and not REPLIES.isdisjoint(element.names.lower().split())
        ):
            apart.add(element)
        elif element.parent in paragraphs or element.tag == "p":
            paragraphs.add(element)
    articles = [x for x in elements if x.tag in ARTICLES and x not in apart]
    held: dict[Element, int] = {}
    for element in reversed(elements):
        counts = element in paragraphs or not articles and element not in apart
        held[element] = sum(
            held.get(x, 0) if isinstance(x, Element) else sum(map(len, x.split())) if counts else 0
            for x in element.children
        )
    longest = max((held[x] for x in articles), default=0)
    needed = set()
    for above in articles:
        if held[above] >= SIBLING_SHARE * longest:
            while above is not None and above not in needed:
                needed.add(above)
                above = above.parent
    for element in elements:
        element.dropped = element.parent is not None and element.parent.dropped or bool(
            element.names and element not in needed and 2 * held[element] <= held[root]
        )


def _score(elements: list[Element]) -> None:
    for element in reversed(elements):
        own = commas = 0
        for child in element.children:
            if isinstance(child, str):
                words = child.split()
                own += sum(map(len, words)) + len(words)
                commas += child.count(",")
            elif not child.dropped:
                element.size += child.size
                element.linked += child.linked
        element.size += own
        element.linked = element.size if element.tag == "a" else element.linked
        if own:
            block = element
            while block.tag not in BLOCKS and block.parent is not None:
                block = block.parent
            points, step = commas + min(own / 100, 3) + (1 if block is element else 0), 1
            above = block.parent or block
            while above is not None:
                above.points += points / step
                above, step = above.parent, step * 2 if step < 2 else step * 1.5
    for element in elements:
        element.points *= 1 - element.linked / element.size if element.size else 0


def _reads_like_prose(element: Element, text: str) -> bool:
    links = element.linked / element.size if element.size else 1
    return links < PROSE_LINKS if len(text) > PROSE_CHARS else not links and text.endswith((".", "!", "?"))


def _blocks(element: Element) -> list[str]:
    """Texts of the blocks in page order, white space made single."""
    blocks, parts = [], []

    def flush() -> None:
        if text := " ".join("".join(parts).split()):
            blocks.append(text)
        parts.clear()

    waiting: list = [element]
    while waiting:
        item = waiting.pop()
        if item is None:
            flush()
        elif isinstance(item, str):
            parts.append(item)
        elif item.tag == "br":
            parts.append(" ")
        elif not item.dropped:
            if item.tag in BLOCKS:
                flush()
                waiting.append(None)
            waiting += reversed(item.children)
    flush()
    return blocks


def _without_links(parent: Element, best: Element) -> list:
    """The children of ``parent`` without blocks and bare lines, besides ``best``, that are mostly links."""
    kept: list = []
    line: list = []

    def end_line() -> None:
        size = sum(len(x.strip()) if isinstance(x, str) else x.size for x in line)
        if sum(x.linked for x in line if isinstance(x, Element)) <= MOSTLY * size:
            kept.extend(line)
        line.clear()

    for child in parent.children:
        if isinstance(child, str) or child is not best and child.tag not in BLOCKS and child.tag != "br":
            line.append(child)
            continue
        end_line()
        if child is best or child.tag in ("h1", "h2") or child.linked <= MOSTLY * child.size:
            kept.append(child)
    end_line()
    return kept


def _spread_text(best: Element) -> list[str]:
    """Blocks of the best container and of what belongs to it around it.

    That is all beside it, and all beside those ancestors that have prose beside them.
    """
    top = inner = best
    while inner.parent is not None:
        outer = inner.parent
        outer.children = _without_links(outer, inner)
        if inner is best or any(
            _reads_like_prose(x, " ".join(_blocks(x))) if isinstance(x, Element) else len(x.strip()) > PROSE_CHARS
            for x in outer.children if x is not inner and (isinstance(x, str) or not x.dropped)
        ):
            top = outer
        inner = outer
    return _blocks(top)


def main_text(html: str | None) -> str:
    """The main text of one page; empty if it has none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    if builder.named:
        _drop_named(builder.root)
    elements = _in_order(builder.root)
    _score(elements)
    best = max(elements, key=lambda x: x.points)
    # An article is kept whole when the best container lies inside it.
    above = best
    while above is not None:
        if above.tag in ("article", "main"):
            best = above
            break
        above = above.parent
    if above is None:
        return "\n".join(_spread_text(best))
    kept = []
    for sibling in best.parent.children if best.parent is not None else [best]:
        if sibling is best:
            kept += _blocks(best)
        elif isinstance(sibling, Element) and not sibling.dropped:
            text = " ".join(_blocks(sibling))
            heading = sibling.tag in ("h1", "h2") and text
            strong = sibling.points >= max(5, SIBLING_SHARE * best.points)
            if heading or text and (strong or sibling.tag == "p" and _reads_like_prose(sibling, text)):
                kept += _blocks(sibling)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The pages with ``html_column`` replaced by a column ``text`` of their main text.

    A null or empty page has an empty text.  A column already named ``text`` is
    replaced.
    """
    others = [c for c in pages.columns if c not in (html_column, "text")]
    rows = pages.select(*others, F.col(html_column).alias("text"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column("text")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return rows.mapInArrow(extract, T.StructType([*rows.schema[:-1], T.StructField("text", T.StringType())]))


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
