"""Main text of web pages, with the boilerplate of a site found in its style tree.

The main text of a page is its main element, or else its articles, or the text beside them if a longer
story is there.  Elements that name another purpose, such as menus and forms, are left out unless they
hold the main text.

Text that no main element or article marks may still hold the site's frame.  For that the pages of a
host are merged into one tree of element paths.  A node matters as far as its presentation (the
children it has) or its content differs from page to page, measured as entropy.  A branch in which
hardly anything differs is part of the frame and is cut from the pages that hold just what the others
hold there.  Copies of a page count once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.tables import stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tr ul".split()
)
# Elements whose content is never text of the page.
UNSEEN = frozenset("button canvas datalist iframe noscript object script select style svg template textarea title".split())
# Elements and roles that are not for the article.
SKIPPED = frozenset("aside dialog footer menu nav".split())
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Elements, classes and ids that are mostly not for the article, but are also put around whole pages.
DOUBTFUL = frozenset("form head header".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " cookie-banner cookie-consent cookie-notice disclaimer footer menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related related-posts replies reply respond share share-buttons sharing sidebar site-footer"
    " social social-links sponsor sponsored subscribe toolbar widget widget-area".split()
)
# Elements that hold the paragraphs of a story.
HOLDERS = frozenset("article body center details div fieldset form main section td".split())
# Start tags that end an open element of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

FRAME_IMPORTANCE = 0.2  # below this a node is the same on nearly all pages


@dataclass(slots=True)
class Element:
    """An open or closed element; ``skip`` is one of the levels below, others are numbers of elements."""

    tag: str
    label: str
    parent: int
    article: int  # the outermost main element or article that it is in, itself included; 0 for none
    main: bool  # in a main element, or one itself
    holder: int  # the nearest element that holds paragraphs
    skip: int
    doubtful: bool  # it or an element around it may be left out
    core: bool = False  # is or holds the main element or the longest article
    size: int = 0  # characters of text in it
    prose: int = 0  # of these, characters that no further holder or article has


SHOWN, DOUBTED, LEFT_OUT, NO_TEXT = range(4)


class Page(HTMLParser):
    """Text blocks of a page as (node, marked, text), in a tree of the paths of its elements.

    ``nodes`` has the path of each node as a number, with the node above it; the root comes first.
    ``has_article`` tells whether the main text is in the marked blocks or in the others.
    What is left out is settled when the whole page is known: never an element around the main
    element or the longest article, nor for its name alone one with most of the page's text.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", "", 0, 0, False, 0, SHOWN, False)]
        self.open: list[int] = []
        self.open_tags: dict[str, int] = defaultdict(int)
        self.pieces: list[tuple[int, str | None]] = []  # element and text, or None where a block ends
        self.blocks: list[tuple[int, bool, str]] = []
        self.nodes: list[tuple[int, int]] = [(0, 0)]
        self.children: dict[int, list[str]] = defaultdict(list)
        self.feed(html or "")
        self.close()
        self._end_block()
        self.has_article = self._settle()
        self._collect()

    def _top(self) -> int:
        return self.open[-1] if self.open else 0

    def _tag(self, at: int) -> str:
        return self.elements[self.open[at]].tag

    def _end_block(self) -> None:
        if self.pieces and self.pieces[-1][1] is not None:
            self.pieces.append((self._top(), None))

    def _close(self, at: int) -> None:
        ends_block = False
        for i in self.open[at:]:
            tag = self.elements[i].tag
            self.open_tags[tag] -= 1
            ends_block = ends_block or tag in BLOCKS
        if ends_block:
            self._end_block()
        del self.open[at:]

    def _settle(self) -> bool:
        """Decide which elements are left out, and whether an article or main element has the main text."""
        elements = self.elements
        for i, text in self.pieces:
            if text is not None:
                x, size = elements[i], len(text.strip())
                x.size += size
                if not (x.article or x.doubtful):
                    elements[x.holder].prose += size
        for x in reversed(elements[1:]):
            if x.skip != NO_TEXT:
                elements[x.parent].size += x.size
        mains = [x for x in elements if x.core and x.size]
        articles = [x for x in elements if x.tag == "article" and x.skip == SHOWN and "comment" not in x.label]
        longest = max(articles, key=lambda x: x.size, default=None)
        # Teasers are articles too: the longest must be longer than any story beside the articles.
        marked = bool(mains) or (longest is not None and longest.size >= max(x.prose for x in elements))
        if marked and longest is not None:
            longest.core = True
        for x in reversed(elements[1:]):
            elements[x.parent].core |= x.core
        for x in elements:
            if x.skip != NO_TEXT and (x.core or (x.skip == DOUBTED and 2 * x.size > elements[0].size)):
                x.skip = SHOWN
        if mains:
            for x in elements:
                x.article = int(x.main)
        return marked

    def _collect(self) -> None:
        """Paths of the elements that are not left out, and the text blocks in them."""
        places = [(0, False)]  # node, left out
        known: dict[tuple[int, str], int] = {}
        for x in self.elements[1:]:
            node, skipped = places[x.parent]
            skipped = skipped or x.skip != SHOWN
            if x.tag in BLOCKS and not skipped:
                self.children[node].append(x.label)
                above, node = node, known.setdefault((node, x.label), len(self.nodes))
                if node == len(self.nodes):
                    self.nodes.append((_digest(x.label, self.nodes[above][0]), above))
            places.append((node, skipped))
        parts: list[str] = []
        for i, text in self.pieces:
            if text is not None:
                if not places[i][1]:
                    parts.append(text)
            elif parts:
                if block := " ".join("".join(parts).split()):
                    self.blocks.append((places[i][0], bool(self.elements[i].article), block))
                parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            for at in range(len(self.open) - 1, -1, -1) if self.open_tags["p"] else ():
                if self._tag(at) == "p":
                    self._close(at)
                    break
                if self._tag(at) in BLOCKS:
                    break
        for at in range(len(self.open) - 1, -1, -1) if tag in ENDS else ():
            if self._tag(at) in ENDS[tag]:
                self._close(at)
                break
            if self._tag(at) in ("ul", "ol", "dl", "table", "select"):
                break
        if tag in VOID or tag in ("td", "th"):
            self.pieces.append((0, " "))
        if tag in VOID:
            return
        own = dict(attrs)
        names = f"{own.get('class') or ''} {own.get('id') or ''}".lower().split() if own else []
        above, number = self.elements[self._top()], len(self.elements)
        article = above.article
        role = (own.get("role") or "").lower()
        main = tag == "main" or role == "main"
        if tag in UNSEEN:
            skip = NO_TEXT
        elif tag in SKIPPED or role in SKIPPED_ROLES or "hidden" in own or (tag == "article" and article and any("comment" in x for x in names)):
            skip = LEFT_OUT
        elif (tag in DOUBTFUL and not (tag == "header" and article)) or (
            tag not in ("html", "body", "article", "main") and not SKIPPED_NAMES.isdisjoint(names)
        ):
            skip = DOUBTED
        else:
            skip = SHOWN
        label = f"{tag}.{'.'.join(sorted(names))}" if names else tag
        inside = article or (number if main or tag == "article" else 0)
        holder = number if tag in HOLDERS else above.holder
        self.elements.append(Element(tag, label, self._top(), inside, above.main or main, holder, skip, above.doubtful or skip != SHOWN, main))
        self.open.append(number)
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an element in HTML

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1) if self.open_tags[tag] else ():
            if self._tag(at) == tag:
                self._close(at)
                return

    def handle_data(self, data: str) -> None:
        self.pieces.append((self._top(), data))


def _digest(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), seed) >> 1


def branch_contents(page: Page) -> tuple[list[int], list[int]]:
    """For each node, a digest and the length of all text in its branch that no article marks."""
    digests, sizes = [0] * len(page.nodes), [0] * len(page.nodes)
    for node, marked, text in page.blocks:
        if not marked:
            digests[node] += _digest(text)
            sizes[node] += len(text)
    for node in range(len(page.nodes) - 1, 0, -1):
        above = page.nodes[node][1]
        digests[above] += digests[node]
        sizes[above] += sizes[node]
    return [digest & (2**63 - 1) for digest in digests], sizes


def main_text(page: Page, frame: list[dict[str, int]] | None = None) -> str:
    """The blocks of the main text, without branches whose content is that of the site's frame.

    Nothing is cut from an article or main element.  A branch with most of the text is kept, for it
    may be an article that the site holds in several versions.
    """
    cut = [False] * len(page.nodes)
    if frame and not page.has_article:
        digests, sizes = branch_contents(page)
        shared = {(x["path"], x["shared"]) for x in frame}
        for node, (path, above) in enumerate(page.nodes):
            cut[node] = cut[above] or ((path, digests[node]) in shared and 2 * sizes[node] <= sizes[0])
    return "\n".join(text for node, marked, text in page.blocks if marked == page.has_article and not cut[node])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (host, html) to (host, page, path, presentation, content), one row per page and path.

    ``page`` is the same for copies.  Versions of a marked article mostly share its longest block.
    """
    for batch in batches:
        rows: list[tuple] = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            page = Page(html.as_py())
            texts = [text for _, marked, text in page.blocks if marked == page.has_article]
            same = _digest(max(texts, key=len, default="") if page.has_article else "\n".join(texts))
            digests, sizes = branch_contents(page)
            for node, (path, _) in enumerate(page.nodes):
                if not node or sizes[node]:
                    rows.append((host, same, path, _digest("\n".join(page.children.get(node, []))), digests[node]))
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["host", "page", "path", "presentation", "content"])


def _importance(nodes: DataFrame, feature: str) -> DataFrame:
    """Per host and path: pages with the node, the entropy of a feature over them, from 0 to 1, and its commonest value."""
    values = nodes.groupBy("host", "path", feature).agg(F.count("*").alias("n"))
    total, weighted = F.sum("n"), F.sum(F.col("n") * F.log("n"))
    entropy = F.when(total > 1, (F.log(total) - weighted / total) / F.log(total)).otherwise(1.0)
    return values.groupBy("host", "path").agg(total.alias("pages"), entropy.alias(feature), F.max(F.struct("n", feature))[feature].alias("shared"))


def site_frames(pages: DataFrame) -> DataFrame:
    """(host, frame) from (host, html): the paths below which hardly anything differs, with the shared content.

    A path must be on at least half of a host's distinct pages, so a host has no more of them than
    about twice the elements of a page.
    """
    nodes = pages.mapInArrow(_nodes, "host string, page long, path long, presentation long, content long")
    distinct = nodes.groupBy("host", "page", "path").agg(F.min("presentation").alias("presentation"), F.min("content").alias("content"))
    nodes = stored(distinct, "site_style")
    tree = _importance(nodes, "presentation").drop("shared").join(_importance(nodes, "content").drop("pages"), ["host", "path"])
    sites = tree.where("path = 0").select("host", F.col("pages").alias("site_pages"))
    same = tree.where((F.col("path") != 0) & (F.greatest("presentation", "content") < FRAME_IMPORTANCE))
    common = same.join(sites, "host").where("2 * pages >= site_pages")
    return common.groupBy("host").agg(F.collect_list(F.struct("path", "shared")).alias("frame"))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``main_text``, its blocks in page order joined by line breaks.

    White space inside a block becomes one space.  Null and empty pages have an empty text.  Pages
    without a host are one site.  An existing column of that name is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    frames = stored(site_frames(pages.select(host.alias("host"), F.col(html).alias("html"))), "site_frames")

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, frame: pa.Array) -> pa.Array:
        return pa.array([main_text(Page(x.as_py()), y.as_py()) for x, y in zip(htmls, frame, strict=True)], pa.string())

    rows = pages.select(F.struct("*").alias("page"), host.alias("host"))
    joined = rows.join(frames, "host", "left")
    kept = [F.col("page")[name].alias(name) for name in pages.columns if name.lower() != "main_text"]
    return joined.select(*kept, extract(F.col("page")[html], F.col("frame")).alias("main_text"))
