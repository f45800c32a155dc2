"""Main text of web pages: a suffix array over each host's token streams, helped by the markup.

Markup says what can't be text of the page: menus, forms, adverts and the like go. What
stands in a marked article stays, since copies of an article on several pages of a host
are articles all the same.

All other blocks are judged by the host's other pages. Their words are concatenated page
by page, and a suffix array brings equal passages side by side. Each task sorts the
streams of its pages and passes on one row per distinct run, so that equal runs
meet however many pages the host has. A block that is mostly covered by runs which also
occur on another page is boilerplate; unique ones are kept.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_table
from .components import join_small
from .hosts import url_host
from .shingles import mix

# Words of the shortest repeated run that counts, and the covered share that condemns a block.
RUN_WORDS = 8
COVERED = 0.5

MAIN, OPEN, DROPPED, FORM = 0, 1, 2, 3

_NAME = re.compile(r"/?([a-zA-Z][^\s/>]*)")
_REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_COMMENT = re.compile(r"!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)
_MARKS = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in ("script", "style", "textarea", "iframe", "title")}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that stand on their own lines; those of the first group also end an open paragraph.
_ENDS_P = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption",
           "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre",
           "section", "summary", "table", "ul"}
_TABLE = {"caption", "table", "tbody", "td", "tfoot", "th", "thead", "tr"}
_BLOCK = _ENDS_P | _TABLE | {"body", "head", "html"}
# What the start of an element ends, if no element of the second kind lies between.
_ENDS = {name: [(("p",), ("button",))] for name in _ENDS_P}
_ENDS["li"].append((("li",), ("ul", "ol", "menu")))
_ENDS["dt"].append((("dt", "dd"), ("dl",)))
_ENDS["dd"].append((("dt", "dd"), ("dl",)))
_ENDS |= {"tr": [(("tr",), ("table",))], "td": [(("td", "th"), ("table",))], "th": [(("td", "th"), ("table",))]}
_DROPPED = {"aside", "button", "dialog", "footer", "math", "menu", "nav", "noscript", "select", "svg", "template"}
# Class, id and role names of the parts around an article.
_DROPPED_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                  "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
                  "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
# Words that such a name may end in: "comment-list" holds comments, but a "notice-period" is no notice.
_HOLDERS = {"area", "bar", "block", "box", "buttons", "container", "content", "group", "inner", "item", "items", "links", "list", "posts",
            "section", "signup", "slot", "thread", "unit", "widget", "wrap", "wrapper"}


def _names(attributes: str) -> set[str]:
    """What the class, id and role names of a tag say it is, each as its last telling word."""
    found = set()
    for value in _MARKS.findall(attributes):
        for name in "".join(value).split():
            words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
            while len(words) > 1 and words[-1] in _HOLDERS:
                words.pop()
            found.update(words[-1:])
    return found


class _Open:
    """The elements open at a place of a page, and the zone it lies in."""

    def __init__(self) -> None:
        self.zone = OPEN
        self.tags: list[tuple[str, int]] = []
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def last(self, *names: str) -> int:
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

    def start(self, name: str, zone: int) -> None:
        self.places.setdefault(name, []).append(len(self.tags))
        if name in _BLOCK:
            self.blocks.append(len(self.tags))
        self.tags.append((name, self.zone))
        self.zone = zone

    def end(self, at: int) -> None:
        """Close the element at a place and all inside it."""
        while 0 <= at < len(self.tags):
            name, self.zone = self.tags.pop()
            self.places[name].pop()
            if name in _BLOCK:
                self.blocks.pop()


def _zone(name: str, attributes: str, zone: int) -> int:
    """The zone inside an element that starts in ``zone``."""
    names = _names(attributes) if attributes and name not in ("body", "html") else set()
    if zone == DROPPED or name in _DROPPED or name == "header" and zone != MAIN or name != "main" and names & _DROPPED_NAMES:
        return DROPPED
    if name == "form":  # one around the whole page may hold the article
        return DROPPED if zone == MAIN else FORM
    return MAIN if name in ("article", "main") or "main" in names else zone


def blocks(page: str) -> list[tuple[int, str]]:
    """(zone, text) of each block of a page, in order: in its article or outside it, without what its markup drops.

    Tags may be left open or cut off, and elements end where HTML ends them. A page
    without text has no blocks. The time grows with the page's length alone.
    """
    found: list[tuple[int, str]] = []
    parts: list[str] = []
    tags, zone = _Open(), OPEN

    def add(text: str) -> None:
        nonlocal zone
        if text and tags.zone in (MAIN, OPEN):
            parts.append(text)
            zone = tags.zone

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((zone, text))

    at, quoted = 0, True
    while (begin := page.find("<", at)) >= 0:
        add(page[at:begin])
        head = _NAME.match(page, begin + 1)
        if not head:
            if page[begin + 1:begin + 2] in ("!", "?", "/"):
                comment = _COMMENT.match(page, begin + 1)
                at = comment.end() if comment else page.find(">", begin) + 1 or len(page)
            else:
                add("<")
                at = begin + 1
            continue
        rest = _REST.match(page, head.end()) if quoted else None
        quoted = rest is not None  # after a quote that nothing closes, quotes hide no end of a tag
        at = rest.end() if rest else page.find(">", head.end()) + 1
        if not at:  # the end of the page cuts the tag off
            at = len(page)
            break
        name, attributes = head[1].lower(), page[head.end():at - 1]
        if name in _BLOCK:
            finish()
        elif name == "br":
            add(" ")
        if page[begin + 1] == "/":
            # Inline elements don't end the blocks in them, nor does anything in a table's cell end what is around it.
            around = tags.last("td", "th") if name in _BLOCK - _TABLE else tags.blocks[-1] if tags.blocks and name not in _BLOCK else -1
            if tags.last(name) > around:
                tags.end(tags.last(name))
            continue
        for ended, around in _ENDS.get(name, ()):
            last = tags.last(*ended)
            if last > tags.last(*around):
                tags.end(last)
        if name in _RAW:
            end = _RAW[name].search(page, at)
            at = end.start() if end else len(page)
        elif name not in _VOID and not attributes.endswith("/"):
            tags.start(name, _zone(name, attributes, tags.zone))
    add(page[at:])
    finish()
    return found


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes of a token stream start, sorted by their first ``depth`` tokens, and whether each differs from the one before.

    Suffixes of fewer tokens are left out. Ranks by 1, 2, 4, ... tokens are each made from two of the last ones.
    """
    if len(tokens) < depth:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    ranks, known = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    while known < depth:
        step = min(known, depth - known)
        ranks = np.unique(ranks[:-step] * len(tokens) + ranks[step:], return_inverse=True)[1].astype(np.int64)
        known += step
    order = np.argsort(ranks, kind="stable")
    return order, np.diff(ranks[order], prepend=-1) != 0


def _stream(texts: list[str], alone: bool, run: int, codes: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The words of a page's blocks as hashes, and the place of each block's first word and of the end.

    Blocks that stand ``alone``, around an article, are each followed by a gap, which makes
    short ones comparable as a whole. ``codes`` keeps the hashes of words that were met before.
    """
    words, starts = [], [0]
    for text in texts:
        for word in text.split(" "):
            if word not in codes:
                codes[word] = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little")
            words.append(codes[word])
        words += [0] * (run - 1) * alone
        starts.append(len(words))
    return np.array(words, np.uint64), np.array(starts)


def _run_codes(tokens: np.ndarray, hosts: np.ndarray | int, starts: np.ndarray, run: int) -> np.ndarray:
    """Hashes of the runs of ``run`` tokens that begin at ``starts``, apart for each host."""
    total = np.zeros(len(starts), np.uint64) + np.asarray(hosts, np.int64).astype(np.uint64)
    for k in range(run):
        total = mix(total + tokens[starts + k])
    return total.view(np.int64)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", run: int = RUN_WORDS,
              covered: float = COVERED) -> DataFrame:
    """(id, url, text, marked) of every row of ``pages``; ``marked`` says whether the page marks its article.

    In a block, character references are decoded and white space becomes one space;
    blocks are joined by an empty line. Null and empty pages have an empty text, an empty
    table gives no rows, and very long pages are read whole. Pages with a null url are judged
    together as one host. Rows that repeat an id are pages of their own, exact repeats count
    once as evidence. Other columns are ignored.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found = [blocks(page.as_py() or "") for page in part.column(3)]
                unsure = [any(zone == OPEN for zone, _ in page) for page in found]
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:3], pa.array([None if x else "\n\n".join(text for _, text in page) for x, page in zip(unsure, found)], pa.string()),
                    pa.array([any(zone == MAIN for zone, _ in page) for page in found]),
                    pa.array([[text for _, text in page] if x else [] for x, page in zip(unsure, found)], pa.list_(pa.string())),
                    pa.array([[zone == OPEN for zone, _ in page] if x else [] for x, page in zip(unsure, found)], pa.list_(pa.bool_()))],
                    ["id", "url", "row", "text", "marked", "blocks", "outside"])

    def streams(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(host, row, words, starts of blocks) of the blocks outside the article of each page."""
        codes: dict[str, int] = {}
        for host, row, marked, texts, outside in zip(*(batch.column(name).to_pylist() for name in ("host", "row", "marked", "blocks", "outside"))):
            yield host, row, *_stream([text for text, x in zip(texts, outside) if x], marked, run, codes)

    def span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each run with the least and greatest page that has it."""
        for batch in batches:
            for first in range(0, len(batch), 500):
                hosts, rows, words, _ = zip(*streams(batch.slice(first, 500)))
                page = np.repeat(np.arange(len(words)), [len(x) for x in words])
                tokens, hosts, rows = np.concatenate(words), np.array(hosts, np.int64)[page], np.array(rows, np.int64)[page]
                order, new = suffix_array(mix(tokens + hosts.astype(np.uint64)), run)
                groups, within = np.cumsum(new) - 1, page[order] == page[order + run - 1]
                order, groups = order[within], groups[within]
                starts = np.flatnonzero(np.diff(groups, prepend=-1))
                least, greatest = (f.reduceat(rows[order], starts) if len(starts) else rows[:0] for f in (np.minimum, np.maximum))
                runs = _run_codes(tokens, hosts[order[starts]], order[starts], run)
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(least), pa.array(greatest)], ["run", "least", "greatest"])

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, row, words, _ in streams(batch):
                runs = np.unique(_run_codes(words, host, np.arange(max(0, len(words) - run + 1)), run))
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(np.full(len(runs), row, np.int64))], ["run", "row"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for (host, _, words, starts), texts, outside, repeated in zip(streams(batch), *(batch.column(x).to_pylist() for x in ("blocks", "outside", "repeated"))):
                runs = _run_codes(words, host, np.arange(max(0, len(words) - run + 1)), run)
                marks = np.zeros(len(words) + 1, np.int64)
                found = np.flatnonzero(np.isin(runs, np.array(repeated or [], np.int64)))
                np.add.at(marks, found, 1)
                np.subtract.at(marks, found + run, 1)
                own = words != 0
                seen = np.concatenate(([0], np.cumsum((np.cumsum(marks[:-1]) > 0) & own)))
                size = np.concatenate(([0], np.cumsum(own)))
                unique = iter(np.diff(seen[starts]) <= covered * np.diff(size[starts]))
                kept.append("\n\n".join(text for text, x in zip(texts, outside) if not x or next(unique)))
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("id", "url")), pa.array(kept, pa.string()), batch.column("marked")],
                                             ["id", "url", "text", "marked"])

    source = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.xxhash64(id_col, url_col, html_col).alias("row"), html_col)
    parsed = stage_table(source.mapInArrow(
        parse, "id long, url string, row long, text string, marked boolean, blocks array<string>, outside array<boolean>"), "page-blocks")
    unsure = parsed.where("text is null").withColumn("host", F.xxhash64(url_host("url")))
    page = unsure.select("host", "row", "marked", "blocks", "outside")
    repeated = stage_table(page.mapInArrow(span, "run long, least long, greatest long").groupBy("run").agg(
        F.min("least").alias("least"), F.max("greatest").alias("greatest")).where("least < greatest").select("run"), "repeated-runs")
    held = join_small(page.mapInArrow(list_runs, "run long, row long"), repeated, "run", "left_semi")
    held = held.groupBy("row").agg(F.collect_set("run").alias("repeated"))
    judged = unsure.drop("text").join(held, "row", "left").mapInArrow(judge, "id long, url string, text string, marked boolean")
    return parsed.where("text is not null").select("id", "url", "text", "marked").unionByName(judged)
