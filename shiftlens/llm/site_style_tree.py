"""Main text of web pages, told from page furniture by comparing the pages of a site.

The branches of all pages of a host are merged into one style tree: a node is a path of elements
with their classes, and for every page it records how the branch was laid out and what it said. A
branch that looks and reads the same on most pages has low entropy and so low importance (a menu, a
notice, a teaser); an article differs on every page. Branches of low importance are removed, along
with those whose markup already names them as furniture.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shiftlens.llm.written import written
from shiftlens.sources.tables import read_table

#: A branch is removed below this importance, which runs from 0 (the same on all pages) to 1 (always new).
MIN_IMPORTANCE = 0.3

#: Elements that never hold the article.
_FURNITURE = frozenset(
    "head title nav footer aside form script style noscript template iframe svg canvas object button select textarea dialog menu".split()
)
#: Words in a class, id or role that name furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner sponsor sponsored promo promotion sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer cookie cookies consent notice popup modal newsletter subscribe comment comments respond disqus share "
    "sharing social related complementary contentinfo search".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Blocks of running text; they belong to the branch around them.
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote figcaption hr".split())
_UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


@dataclass
class _Branch:
    #: Hash of the elements and classes that lead to the branch.
    path: int
    tag: str
    parent: int
    is_furniture: bool
    in_article: bool
    content: list[str] = field(default_factory=list)


class _Page(HTMLParser):
    """Branches of a page, and its blocks of text in order with the branch that each lies in."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.branches = [_Branch(0, "", 0, False, False)]
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._line: list[str] = []
        self.feed(_UNFINISHED_TAG.sub("", html))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE:
            if tag in ("br", "img"):
                self._line.append(" ")
            return
        self._end_block()
        if tag in _VOID:
            return
        if self._open[-1][0] == "p":
            self._open.pop()
        parent = self._open[-1][1]
        if tag in _TEXT_BLOCKS and not attrs:
            self.branches[parent].content.append(tag)
            self._open.append((tag, parent))
            return
        around, named = self.branches[parent], dict(attrs)
        names = re.split(r"[^a-z]+", " ".join(named.get(key) or "" for key in ("class", "id", "role")).lower())
        is_furniture = tag in _FURNITURE or not _FURNITURE_NAMES.isdisjoint(names) or "hidden" in named
        if tag in ("article", "main", "body", "html"):
            is_furniture = "comment" in names or "comments" in names
        elif tag == "header" and not around.in_article:
            is_furniture = True
        in_article = around.in_article or tag in ("article", "main")
        around.content.append(tag)
        path = _hash(f"{around.path}/{tag}.{named.get('class') or ''}")
        self.branches.append(_Branch(path, tag, parent, around.is_furniture or is_furniture, in_article))
        self._open.append((tag, len(self.branches) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            return
        self._end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                del self._open[depth:]
                return

    def handle_data(self, data: str) -> None:
        self._line.append(data)

    def _end_block(self) -> None:
        text = " ".join("".join(self._line).split())
        self._line.clear()
        if text:
            branch = self._open[-1][1]
            self.blocks.append((branch, text))
            self.branches[branch].content.append(text)


def host_of(url: str) -> Column:
    """Host name in a web address, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(F.col(url).cast("string"), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """Merge the pages of each host (``host``, ``html``) and list the branches to remove (``host``, ``branches``).

    Exact copies of a page count once, so that a page copied many times doesn't look like furniture.
    Two differing pages are enough to compare; a branch that only one page has is new and stays.
    The table has one row per host that has such branches.
    """
    styles = pages.select("host", "html").mapInPandas(_styles, "host string, branch long, style long, page long")
    seen = styles.groupBy("host", "branch", "style").agg(F.approx_count_distinct("page").alias("n"))
    totals = F.sum("n").alias("m"), F.sum(F.col("n") * F.log2("n")).alias("s")
    # The entropy of the styles with the number of pages as base: log m - sum(n log n) / m, over log m.
    importance = 1 - F.col("s") / F.col("m") / F.log2("m")
    nodes = seen.groupBy("host", "branch").agg(*totals).where((F.col("m") > 1) & (importance < MIN_IMPORTANCE))
    return nodes.groupBy("host").agg(F.collect_set("branch").alias("branches"))


def with_main_text(pages: DataFrame, output: str = "text", url: str = "url", html: str = "html") -> DataFrame:
    """Add column ``output``, the main text of each page: its blocks in page order, one to a line.

    Character references are decoded, white space inside a block becomes one space. Null and empty
    pages give an empty text. A page that marks its article (``article`` or ``main``) gives only
    that, and paragraphs directly in it always stay; other pages give all that is no furniture. If
    the site's statistics would remove everything, only branches named as furniture go. All other
    columns stay; one already named ``output`` is replaced.
    """
    found = pages.select(host_of(url).alias("host"), F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"))
    # Written, the table's size is known, and the planner can choose how to join it.
    unimportant = written(unimportant_branches(found), "site-branches").withColumnsRenamed({"host": "_host", "branches": "_branches"})

    @F.arrow_udf("string")
    def main_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sources, branches in batches:
            yield pa.array([_main_text(s.as_py() or "", b.as_py() or ()) for s, b in zip(sources, branches)], pa.string())

    joined = pages.join(unimportant, host_of(url) == F.col("_host"), "left")
    return joined.withColumn(output, main_text.asNondeterministic()(F.col(html).cast("string"), "_branches")).drop("_host", "_branches")


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters (page_id, url, text, n_chars)."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _hash(text: str) -> int:
    return xxh64_intdigest(text.encode("utf-8", "replace")) >> 1


def _styles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What every branch of every page looks like; furniture by name is left out, as it goes anyway."""
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"], batch["html"]):
            page = _Page(html)
            whole = _hash(html)
            # Branches come before those inside them, so a walk from the last gathers all content.
            for branch in reversed(page.branches[1:]):
                style = _hash("\n".join(branch.content))
                page.branches[branch.parent].content.append(str(style))
                if not branch.is_furniture:
                    rows.append((host, branch.path, style, whole))
        yield pd.DataFrame(rows, columns=["host", "branch", "style", "page"])


def _main_text(html: str, unimportant: list[int]) -> str:
    page, removed = _Page(html), set(unimportant)
    has_article = any(branch.in_article and not branch.is_furniture for branch in page.branches)
    noisy = []
    for branch in page.branches:
        fixed = branch.tag in ("", "html", "body", "article", "main")
        noisy.append(bool(removed) and (noisy[branch.parent] if noisy else False) or not fixed and branch.path in removed)
    named = [(i, text) for i, text in page.blocks if not page.branches[i].is_furniture and (page.branches[i].in_article or not has_article)]
    return "\n".join([text for i, text in named if not noisy[i]] or [text for _, text in named])
