"""Main text of web pages.

What a page shares with other pages of its host is boilerplate. A host's suffix array shows it: suffixes
that start with the same eight tokens are neighbours there. Only that much of the order is needed, so
runs of eight get names by prefix doubling, and the array is sorted in slices dealt by name, which
keeps the work in proportion to the pages, however many a host has.

Tags and class names are a check afterwards. Text that they mark as menus, adverts, notices, forms or
comments never counts; an article that is mostly found elsewhere too is a copy and stays whole; and
scraps too short to compare stay only where the article is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa.llm.texts import CACHED_CHUNKS, slices
from feedqa.session import ship_self
from feedqa.tables import read_table

REPEATED = 8
"""Tokens in the shortest run that counts as boilerplate; a power of two."""
COVERED = 0.8
"""Share of a block's tokens in such runs from which it is boilerplate."""
COPIED = 0.5
"""Share of an article's tokens in such runs above which it is a copy of another article."""

_UNSEEN = set("script style head title noscript template iframe object svg canvas".split())
_MARKED = set("nav header footer aside form button select textarea menu dialog".split())
_MARKED_CLASS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal"
    r"|newsletter|subscribe|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|footer|masthead|share|sharing|social"
    r"|related|recommended|comments?|replies|disqus)(?:$|[\s_-])", re.I)
_BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
              "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody "
              "tfoot thead tr ul".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_IMPLIED_END = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"},
                "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}


class PageParser(HTMLParser):
    """Cuts a page into blocks of text: marked ones, and others with whether the article holds them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool]] = []
        self.marked: list[str] = []
        self._open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]  # tag, unseen, marked, article
        self._text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        _, unseen, marked, article = self._open[-1]
        if text and not unseen:
            if marked:
                self.marked.append(text)
            else:
                self.blocks.append((text, article))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag == "hr":
                self._end_block()
            self._text.append(" ")
            return
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        _, unseen, marked, article = self._open[-1]
        starts = tag in ("article", "main") and not marked and not _MARKED_CLASS.search(named)
        is_marked = (tag in _MARKED and not (tag == "header" and article)) or bool(named and _MARKED_CLASS.search(named))
        if tag in _BLOCKS or is_marked or tag in _UNSEEN:
            self._end_block()
        if (ends := _IMPLIED_END.get(tag)) and self._open[-1][0] in ends:
            self._open.pop()
            _, unseen, marked, article = self._open[-1]
        self._open.append((tag, unseen or tag in _UNSEEN, marked or is_marked, article or starts))
        if tag in ("td", "th"):
            self._text.append(" ")

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self._open) - 1, 0, -1):
            if self._open[place][0] == tag:
                if tag in _BLOCKS or self._open[place][1:] != self._open[place - 1][1:]:
                    self._end_block()
                del self._open[place:]
                return
        if tag in _BLOCKS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def parse_page(html: str | None) -> PageParser:
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    return parser


class RunNames:
    """Names for the runs of ``REPEATED`` tokens in a stream, one for each place where a run starts.
    Equal runs on pages of one host have equal names in every task."""

    def __init__(self):
        self._known: dict[str, int] = {}

    def names(self, host: str, words: list[str]) -> np.ndarray:
        known = self._known
        if len(known) > CACHED_CHUNKS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        name = np.fromiter(map(known.__getitem__, words), np.uint64, len(words)) ^ np.uint64(xxhash.xxh64_intdigest(host))
        step = 1
        while step < REPEATED:  # a run is named after its halves
            name = name[:-step] * np.uint64(0x9E3779B97F4A7C15) + name[step:]
            name = (name ^ (name >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
            name ^= name >> np.uint64(29)
            step *= 2
        return name


def _shared_runs(group: pa.Table) -> pa.Table:
    """Sort one slice of the suffix arrays; per page, the names of its runs that another page has too."""
    names = np.frombuffer(b"".join(group.column("names").to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), np.uint32)
    pages = np.repeat(np.frombuffer(b"".join(group.column("pages").to_pylist()), np.int64), counts)
    order = np.argsort(names, kind="stable")
    names, pages = names[order], pages[order]
    start = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    several = np.minimum.reduceat(pages, start) != np.maximum.reduceat(pages, start)
    shared = np.repeat(several, np.diff([*start, len(names)]))
    names, pages = names[shared], pages[shared]
    order = np.argsort(pages, kind="stable")
    names, pages = names[order], pages[order]
    cuts = np.flatnonzero(np.concatenate([[True], pages[1:] != pages[:-1]])) if len(pages) else np.zeros(0, np.int64)
    return pa.table({"page": pa.array(pages[cuts], pa.int64()), "runs": pa.array(
        [np.unique(some).tobytes() for some in np.split(names, cuts[1:])][:len(cuts)], pa.binary())})


def main_blocks(blocks: list[str], in_article: list[bool], shared: np.ndarray) -> list[str]:
    """The blocks that are main text; ``shared`` says where runs start that other pages have too."""
    sizes = np.array([len(block.split()) for block in blocks], np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    change = np.zeros(ends[-1] + REPEATED + 1, np.int64)
    starts = np.flatnonzero(shared)
    change[starts] += 1
    change[starts + REPEATED] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:ends[-1]] > 0)])
    repeated, inside = np.diff(covered[ends]), np.array(in_article, bool)
    copied = repeated[inside].sum() > COPIED * sizes[inside].sum()
    unique = repeated < COVERED * sizes
    kept = np.where(inside, unique | copied, unique & ((sizes >= REPEATED) | (not inside.any())))
    return [block for block, keep in zip(blocks, kept.tolist()) if keep]


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Blocks stand in page order, joined by line breaks, with one space for any white space inside.
    The text is empty for pages without any, NULL html included. Rows with repeated or NULL keys
    stay apart; pages without a url share one host. Pages of a host that differ in marked parts
    only are one page, so their text is not taken for boilerplate.
    """
    spark = pages.sparkSession
    ship_self(spark)
    kind = pages.schema["page_id"].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[\w+.-]+:)?(?://)?(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", F.col("url").cast("string"), "html").withColumn("host", host)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def page_number(host: str, page: PageParser) -> int:
        text = "\n".join([host, *(block for block, _ in page.blocks)])
        return xxhash.xxh64_intdigest(text) - (1 << 63)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = RunNames()
        for batch in slices(batches, "html"):
            numbers, found = [], []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                page = parse_page(html)
                streams = [[w for block, _ in page.blocks for w in block.split()], [w for block in page.marked for w in block.split()]]
                numbers.append(page_number(host, page))
                found.append(np.unique(np.concatenate([runs.names(host, words) for words in streams])))
            names, owner = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
            part = (names >> np.uint64(20)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            names, owner, part = names[order], owner[order], part[order]
            cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            rows = []
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                own, counts = np.unique(owner[cuts[k]:cuts[k + 1]], return_counts=True)
                rows.append({"part": k, "names": names[cuts[k]:cuts[k + 1]].tobytes(), "counts": counts.astype(np.uint32).tobytes(),
                             "pages": np.array(numbers, np.int64)[own].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("part", pa.int32()), ("names", pa.binary()), ("counts", pa.binary()), ("pages", pa.binary())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [parse_page(html) for html in batch.column("html").to_pylist()]
            numbers = [page_number(host, page) for host, page in zip(batch.column("host").to_pylist(), found)]
            yield pa.RecordBatch.from_arrays([
                batch.column("page_id"), batch.column("url"), batch.column("host"), pa.array(numbers, pa.int64()),
                pa.array([[text for text, _ in f.blocks] for f in found], pa.list_(pa.string())),
                pa.array([[article for _, article in f.blocks] for f in found], pa.list_(pa.bool_()))],
                ["page_id", "url", "host", "page", "blocks", "in_article"])

    def keep_main(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = RunNames()
        for batch in batches:
            texts = []
            for row in batch.select(["host", "blocks", "in_article", "runs"]).to_pylist():
                names = runs.names(row["host"], [w for block in row["blocks"] for w in block.split()])
                shared = np.isin(names, np.frombuffer(b"".join(row["runs"] or ()), np.uint64))
                texts.append("\n".join(main_blocks(row["blocks"], row["in_article"], shared)))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    shared = (pages.select("host", "html").mapInArrow(index, "part int, names binary, counts binary, pages binary")
              .groupBy("part").applyInArrow(_shared_runs, "page long, runs binary")
              .groupBy("page").agg(F.collect_list("runs").alias("runs")))
    parsed = pages.mapInArrow(parse, f"page_id {kind}, url string, host string, page long, blocks array<string>, "
                                     "in_article array<boolean>")
    texts = parsed.join(shared, "page", "left").select("page_id", "url", "host", "blocks", "in_article", "runs").mapInArrow(
        keep_main, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, tables, "pages"))
