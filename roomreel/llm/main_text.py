"""Main text of web pages, from the container that most pages of a host keep it in.

Pages of one host share a layout. Every page first proposes the container that holds its text,
named by the tags and classes on the way to it with numbers generalised, such as
``html/body/div.post-#``. Spark counts the proposals of each host, and the path with most votes is
then used to extract all its pages. One odd page so can't lead its own extraction astray, and a
page that has little of its text in the winning container falls back on its own.

Votes are counted in partial sums. The paths of the largest hosts are copied to all tasks, so their
pages stay where they are and a host with a third of all pages is no burden.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomreel.llm.columns import add_columns, without
from roomreel.llm.url_rules import url_host
from roomreel.session import materialize

#: Elements that never hold main text, whatever is inside.
LEFT_OUT = frozenset("head script style noscript template nav header footer aside button select textarea "
                     "iframe object svg canvas audio video dialog menu".split())
#: Words in a class, id or role that mark the same for other elements.
LEFT_OUT_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
                           "cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice "
                           "pagination popup promo promoted related share sharing sidebar social sponsor sponsored "
                           "subscribe toolbar widget complementary contentinfo search".split())
#: Words that turn the meaning round, as in ``has-sidebar`` or ``ad-free``.
QUALIFIERS = frozenset("has have no non not with without free".split())
CONTAINERS = frozenset("html body main article section div td center".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a sibling of the same kind closes.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
#: Share of a page's text that the host's container must hold to be used for the page.
MOST = 0.8
#: Hosts with at least this part of all pages have their paths copied to all tasks; there can't be more of them.
LARGE_HOSTS = 10_000


def marks_boilerplate(names: str) -> bool:
    """Whether a class, id or role begins or ends with a listed word, without a qualifier."""
    for name in names.lower().split():
        words = re.findall("[a-z]+", name)
        if words and (words[0] in LEFT_OUT_WORDS or words[-1] in LEFT_OUT_WORDS) and QUALIFIERS.isdisjoint(words):
            return True
    return False


def summed_outwards(outer: list[int], amounts: Iterable[tuple[int, int]]) -> list[int]:
    """The amounts in each element and all within it; ``outer`` names the next outer element, or -1."""
    sums = [0] * (len(outer) + 1)
    for element, amount in amounts:
        sums[element] += amount
    for element in range(len(outer) - 1, -1, -1):
        if outer[element] >= 0:
            sums[outer[element]] += sums[element]
    return sums[:-1]


class _Page(HTMLParser):
    """Reads a page into text blocks, each with the containers around it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # Tag, innermost container, innermost marked element, left out.
        self.open: list[tuple[str, int, int, bool]] = [("", -1, -1, False)]
        self.open_tags: Counter[str] = Counter()
        self.marked: list[int] = []  # the next outer marked element of each
        self.articles: list[tuple[int, int]] = []  # container and innermost marked element
        self.paths: list[str] = []  # depth and digest of the steps, so that deep pages stay small
        self.depths: list[int] = []
        self.parents: list[int] = []
        self.blocks: list[tuple[int, str]] = []
        self.block_marks: list[int] = []
        self.link_blocks: list[bool] = []
        self.line: list[str] = []
        self.line_in = self.line_mark = -1
        self.linked = 0
        # A page cut off inside a tag ends before it.
        last = html.rfind("<")
        self.feed(html[:last] if last > html.rfind(">") and re.match("<([a-zA-Z/!?]|$)", html[last:]) else html)
        self.close()
        self._end_block()
        self._leave_out()

    def _end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            self.blocks.append((self.line_in, text))
            self.block_marks.append(self.line_mark)
            self.link_blocks.append(2 * self.linked > len(text))
        self.line, self.linked = [], 0

    def _leave_out(self) -> None:
        """Drop the text of marked elements, but not of those around the main article or, without one, most text."""
        if not self.marked:
            return
        inner = summed_outwards(self.parents, ((inside, len(text)) for inside, text in self.blocks))
        held = summed_outwards(self.marked, ((mark, len(text)) for (_, text), mark in zip(self.blocks, self.block_marks)))
        container, mark = max(self.articles, key=lambda x: inner[x[0]], default=(-1, -1))
        if container >= 0 and inner[container]:
            kept = set()
            while mark >= 0:
                kept.add(mark)
                mark = self.marked[mark]
        else:
            total = sum(len(text) for _, text in self.blocks)
            kept = {mark for mark, size in enumerate(held) if 2 * size > total}
        stays = [True] * (len(self.marked) + 1)  # the last is for text outside of all
        for mark, outer in enumerate(self.marked):
            stays[mark] = mark in kept and stays[outer]
        chosen = [stays[mark] for mark in self.block_marks]
        self.link_blocks = [x for x, stay in zip(self.link_blocks, chosen) if stay]
        self.blocks = [x for x, stay in zip(self.blocks, chosen) if stay]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self._end_block()
            if tag not in VOID:
                self._close_before(tag)
        if tag in VOID:
            return
        _, inside, mark, left_out = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        left_out = left_out or tag in LEFT_OUT
        marked = tag == "form" or (bool(names) and tag not in ("html", "body", "main") and marks_boilerplate(names))
        marked = marked and not left_out
        if marked:
            self.marked.append(mark)
            mark = len(self.marked) - 1
        if tag in CONTAINERS and not left_out:
            classes = next((value or "" for name, value in attrs if name == "class"), "")
            step = ".".join([tag, *sorted(re.sub(r"\d+", "#", classes).split())])
            self.depths.append(self.depths[inside] + 1 if inside >= 0 else 0)
            digest = xxhash.xxh3_64_hexdigest(f"{self.paths[inside]}/{step}" if inside >= 0 else step)
            self.paths.append(f"{self.depths[-1]:06d}/{digest}")
            self.parents.append(inside)
            inside = len(self.paths) - 1
            if tag in ("article", "main") and not marked:
                self.articles.append((inside, mark))
        self.open.append((tag, inside, mark, left_out))
        self.open_tags[tag] += 1

    def _close_from(self, at: int) -> None:
        self.open_tags.subtract(x[0] for x in self.open[at:])
        del self.open[at:]

    def _close_before(self, tag: str) -> None:
        """Close what the new block ends: an open paragraph, or a sibling such as the last list item."""
        closed = CLOSED_BY.get(tag, {"p"})
        if not any(self.open_tags[name] for name in closed):
            return
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name in closed:
                self._close_from(at)
                return
            if name in CONTAINERS or name in ("ul", "ol", "table", "dl") or name in LEFT_OUT:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if not self.open_tags[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == tag:
                self._close_from(at)
                return
            if tag not in CONTAINERS and tag not in LEFT_OUT and name in CONTAINERS:
                return  # a stray end tag doesn't close containers

    def handle_data(self, data: str) -> None:
        _, inside, mark, left_out = self.open[-1]
        if not left_out:
            self.line.append(data)
            self.line_in, self.line_mark = inside, mark
            if any(x[0] == "a" for x in self.open[-3:]):
                self.linked += len(data.strip())

    def proposal(self) -> str | None:
        """The path of the innermost container with all text blocks; those that are mostly links don't count."""
        holders = {inside for (inside, _), links in zip(self.blocks, self.link_blocks) if not links}
        holders = holders or {inside for inside, _ in self.blocks}
        if not holders or -1 in holders:
            return None
        counts = summed_outwards(self.parents, ((inside, 1) for inside in holders))
        # Those with all holders lie within each other, and an inner container comes later.
        return next((self.paths[c] for c in range(len(counts) - 1, -1, -1) if counts[c] == len(holders)), None)

    def _within(self, path: str | None) -> list[str]:
        inside = [False] * (len(self.paths) + 1)  # the last is for text outside of all containers
        for container, parent in enumerate(self.parents):
            inside[container] = self.paths[container] == path or inside[parent]
        return [text for container, text in self.blocks if inside[container]]

    def text(self, path: str | None) -> str:
        """The text in containers with this path if that is most of it, or else in the page's own proposal."""
        found = self._within(path)
        if not found or sum(map(len, found)) < MOST * sum(len(text) for _, text in self.blocks):
            path = self.proposal()
            found = [text for _, text in self.blocks] if path is None else self._within(path)
        return " ".join(found)


def _with_host_path(rows: DataFrame, winners: DataFrame, host: str, path: str) -> DataFrame:
    """Add its host's path to every row, without gathering the rows of a large host."""
    total = winners.agg(F.sum("pages")).first()[0] or 0
    large = F.col("pages") * LARGE_HOSTS >= total
    found = rows.join(F.broadcast(winners.filter(large).select(host, path, F.lit(True).alias("_large"))), host, "left")
    small = winners.filter(~large).select(F.col(host).alias("_small_host"), F.col(path).alias("_small_path"))
    if small.isEmpty():
        return found.drop("_large")
    # Rows that have their path, or no host, are spread by a key that no host equals.
    settled = F.col("_large").isNotNull() | (F.col(host) == "")
    key = F.when(settled, F.concat(F.lit("/"), F.rand(7).cast("string"))).otherwise(F.col(host))
    found = found.withColumn("_host_key", key).join(small, F.col("_host_key") == F.col("_small_host"), "left")
    return found.withColumn(path, F.coalesce(path, "_small_path")).drop("_large", "_host_key", "_small_host", "_small_path")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "main_text",
                      keep_html: bool = False) -> DataFrame:
    """Add the main text of every page: blocks in page order, joined by one space.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments. Null or empty html gives an empty text. Pages without a host are extracted by
    their own container. Repeated rows are all kept; a column already named ``into`` is replaced.
    """
    host, path, source = "_page_host", "_page_path", "_page_source"
    rows = without(pages, [into]).withColumn(host, url_host(F.col(f"`{url}`")))

    def propose(column: pa.Array) -> list:
        return [[_Page(x.as_py() or "").proposal() for x in column]]

    proposals = add_columns(rows.filter(F.col(host) != "").select(host, F.col(f"`{html}`").alias(source)), source,
                            T.StructType([T.StructField(path, T.StringType())]), propose, keep_source=False)
    votes = proposals.groupBy(host, path).count()
    by_host = Window.partitionBy(host)
    ranked = F.row_number().over(by_host.orderBy(F.col(path).isNull(), F.desc("count"), path))
    winners = votes.withColumn("rank", ranked).withColumn("pages", F.sum("count").over(by_host)).filter("rank = 1")
    winners = materialize(winners.select(host, path, "pages"), "host_paths")

    def extract(column: pa.StructArray) -> list:
        return [[_Page(x or "").text(p) for x, p in zip(column.field(0).to_pylist(), column.field(1).to_pylist())]]

    chosen = _with_host_path(rows, winners, host, path).withColumn(source, F.struct(F.col(f"`{html}`"), F.col(path)))
    chosen = chosen.drop(host, path) if keep_html else chosen.drop(host, path, html)
    return add_columns(chosen, source, T.StructType([T.StructField(into, T.StringType())]), extract, keep_source=False)
