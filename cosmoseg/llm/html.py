"""The main text of web pages: markup and page furniture removed, repeats of a host as well."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoseg.llm import tables

#: Elements that hold no main text, wherever they stand: blocks, and those inside a line.
FURNITURE_BLOCKS = frozenset("nav menu header footer aside form dialog head".split())
FURNITURE = FURNITURE_BLOCKS | frozenset("""script style noscript template button select textarea
    iframe object svg canvas audio video""".split())
#: Words that mark such elements as a class, id or role ...
MARKS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer gdpr header menu
    modal nav navbar navigation newsletter notice popup promo promoted related search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: ... alone, joined to each other, or to one of these: "main-menu", but not "has-sidebar".
BESIDE = frozenset("""area bar block bottom box container global left links list main page primary
    reader right secondary section site top user wrapper""".split())
MAIN = frozenset({"article", "main"})
BLOCK = frozenset("""address article blockquote body center dd details div dl dt fieldset figcaption
    figure h1 h2 h3 h4 h5 h6 hr li main ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()) | FURNITURE_BLOCKS
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Words in a row (a power of two) that count as boilerplate if so large a share of the host's
#: distinct pages hold them ...
RUN, SHARE = 8, 0.6
#: ... and at least so many.
FEW = 3
#: A page that shares more than half of its words, and more than so many, is another version of
#: the same article and stays whole.
VERSION = 50
#: Larger hosts are searched in parts of about so many characters, but of so many pages at least.
PART, PART_PAGES = 4_000_000, 100
#: Runs are sent to all tasks up to so many bytes, and joined by host beyond.
BROADCAST_BYTES = 64_000_000


def _is_marked(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role says that an element is page furniture."""
    names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
    parts = [set(re.split(r"[-_]+", name)) for name in names]
    return any(not MARKS.isdisjoint(p) and p <= MARKS | BESIDE for p in parts)


class _Page(HTMLParser):
    """Collects the blocks of text by where they stand.

    ``main`` are those of the article, ``other`` all that no furniture holds. ``covered`` are
    those of an article inside an element that is furniture by its name alone.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.main: list[str] = []
        self.other: list[str] = []
        self.covered: list[str] = []
        self.open: list[str] = []
        self.hidden: list[tuple[int, bool]] = []  # furniture: its place in ``open``, if by name alone
        self.parts: list[str] = []

    def blocks(self) -> list[str]:
        """The article; if none is in sight, the longer of a covered one and all other text."""
        return self.main or max(self.other, self.covered, key=lambda x: sum(map(len, x)))

    def article(self) -> int | None:
        """The place of the outermost open element for main text."""
        return next((k for k, tag in enumerate(self.open) if tag in MAIN), None)

    def shown(self) -> list[str] | None:
        """Where text belongs here; None if it is left out."""
        place = self.article()
        if not self.hidden:
            return self.other if place is None else self.main
        around = place is not None and all(k < place and named for k, named in self.hidden)
        return self.covered if around else None

    def end_block(self) -> None:
        text, blocks = " ".join("".join(self.parts).split()), self.shown()
        if text and blocks is not None:
            blocks.append(text)
            if blocks is self.main:
                self.other.append(text)
        self.parts = []

    def close_from(self, place: int) -> None:
        self.end_block()
        del self.open[place:]
        while self.hidden and self.hidden[-1][0] >= place:
            self.hidden.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_block()
            return
        if tag in BLOCK:
            self.end_block()
            if "p" in self.open:  # a paragraph ends where the next block begins
                self.close_from(len(self.open) - 1 - self.open[::-1].index("p"))
            elif tag == "li" and self.open[-1:] == ["li"]:
                self.close_from(len(self.open) - 1)
        if tag in FURNITURE or tag not in ("html", "body") and _is_marked(attrs):
            self.hidden.append((len(self.open), tag not in FURNITURE))
        self.open.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.open:
            place = len(self.open) - 1 - self.open[::-1].index(tag)
            if tag in BLOCK:
                self.close_from(place)
            else:
                del self.open[place]
                self.hidden = [(k - (k > place), named) for k, named in self.hidden if k != place]

    def handle_data(self, data: str) -> None:
        if self.shown() is not None:
            self.parts.append(data)


def text_blocks(html: str | None) -> list[str]:
    """The blocks of the article, or of the whole page if it marks none; none for null."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.blocks()


def word_codes(text: str) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in text.encode().split()], np.uint64)


def run_codes(codes: np.ndarray) -> np.ndarray:
    """A hash for each run of ``RUN`` words, in the order of their first words."""
    size = 1
    while size < RUN:
        codes = codes[:-size] * np.uint64(0x9E3779B97F4A7C15) + codes[size:]
        codes ^= codes >> np.uint64(32)
        size *= 2
    return codes.view(np.int64)


def suffix_array(words: np.ndarray, depth: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """(places, ranks): the suffixes of ``words`` in the order of their first ``depth`` words.

    Suffixes alike so far share a rank. Each round doubles the words looked at, by the ranks of
    the suffix and of the one that follows what was compared.
    """
    ranks, size = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while size < depth:
        ahead = np.zeros_like(ranks)
        ahead[:-size] = ranks[size:] + 1
        ranks = np.unique(ranks * (len(ranks) + 1) + ahead, return_inverse=True)[1].astype(np.int64)
        size *= 2
    return np.argsort(ranks, kind="stable"), ranks


def shared_runs(texts: list[str]) -> np.ndarray:
    """The codes of all runs of ``RUN`` words that enough of these distinct ``texts`` hold.

    The texts' words are put one after another and their suffixes sorted, so that equal passages
    lie side by side. A longer passage is one run after another.
    """
    pages = [word_codes(t) for t in texts]
    pages = [p for p in pages if len(p) >= RUN]
    least = max(FEW, SHARE * len(texts))
    if len(pages) < least:
        return np.zeros(0, np.int64)
    places, ranks = suffix_array(np.concatenate(pages))
    sizes = np.array([len(p) for p in pages])
    ends, page = np.cumsum(sizes), np.repeat(np.arange(len(pages)), sizes)
    places = places[places + RUN <= ends[page[places]]]  # runs that end on their page
    rank, page = ranks[places], page[places]  # by rank, and by page within a rank
    new = np.concatenate([[True], rank[1:] != rank[:-1]])
    holders = np.add.reduceat(new | np.concatenate([[True], page[1:] != page[:-1]]), np.flatnonzero(new))
    begins = places[new][holders >= least]
    words = np.concatenate(pages)
    return np.array([run_codes(words[b:b + RUN])[0] for b in begins], np.int64)


def common_runs(texts: DataFrame) -> DataFrame:
    """(host, runs): the runs that most distinct texts of a host hold, from (host, text).

    A host too large for one task is dealt out in parts by text. A run counts if most texts of
    any part hold it, which is so for every run that most texts of the host hold. Each text is
    shuffled once, compressed, and copies within a task not at all.
    """
    known = texts.filter("host != ''").withColumn("code", F.xxhash64("text"))
    large = (known.groupBy("host", "code").agg(F.first(F.length("text")).alias("size")).groupBy("host")
             .agg(F.least(F.sum("size") / PART, F.count("*") / PART_PAGES).cast("int").alias("parts"))
             .filter("parts > 1"))  # at most a row for each PART characters
    dealt = known.join(F.broadcast(large), "host", "left").select(
        "host", F.pmod("code", F.coalesce("parts", F.lit(1))).cast("int").alias("part"), "code", "text")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, press = set(), zstandard.ZstdCompressor()
        for batch in batches:
            fresh = []
            for k, key in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                if key not in seen:
                    seen.add(key)
                    fresh.append(k)
            part = batch.take(fresh)
            texts = [press.compress(t.encode()) for t in part.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(texts, pa.binary())],
                                             ["host", "part", "code", "packed"])

    def searched(group: pd.DataFrame) -> pd.DataFrame:
        packed = group.drop_duplicates("code")["packed"]
        runs = np.zeros(0, np.int64)
        if len(packed) >= FEW:
            press = zstandard.ZstdDecompressor()
            runs = shared_runs([press.decompress(p).decode() for p in packed])
        return pd.DataFrame({"host": group["host"].iloc[:1], "runs": [runs]})[:len(runs)]

    return (dealt.mapInArrow(packed, "host string, part int, code long, packed binary")
            .groupBy("host", "part").applyInPandas(searched, "host string, runs array<long>")
            .groupBy("host").agg(F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs")))


def without_runs(text: str, runs: np.ndarray) -> str:
    """``text`` without the words that lie in one of the ``runs``, and without lines left empty."""
    begins = np.flatnonzero(np.isin(run_codes(word_codes(text)), runs))
    if not len(begins):
        return text
    keep = np.ones(len(text.split()), bool)
    for k in range(RUN):
        keep[begins + k] = False
    if len(keep) - keep.sum() > max(VERSION, len(keep) / 2):
        return text
    left = iter(keep.tolist())
    lines = [[w for w in line.split(" ") if next(left)] for line in text.split("\n")]
    return "\n".join(" ".join(line) for line in lines if line)


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): one row per row of ``pages``, blocks joined by line breaks.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    left out by their elements and marks, but never an article for the name of an element around
    it. What is left of a host's pages is searched for passages that most of them hold, which no
    mark gave away; pages of the same text count once, and versions of one article stay whole.
    Null pages give an empty text, an empty table an empty one.
    """
    @F.pandas_udf("string")
    def marked_text(html: pd.Series) -> pd.Series:
        return html.map(lambda page: "\n".join(text_blocks(page)), na_action=None)

    @F.pandas_udf("string")
    def own_text(text: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else without_runs(t, r) for t, r in zip(text, runs)], dtype=object)

    address = F.coalesce(F.col("url"), F.lit(""))
    host = tables.ascii_lower(F.regexp_extract(address, r"^[\s\S]*?://([^/?#]*)", 1))
    texts = tables.stored(pages.select("page_id", "url", host.alias("host"),
                                       marked_text("html").alias("text")), "page-texts")
    common = tables.stored(common_runs(texts), "common-runs")
    if (common.agg(F.sum(F.size("runs"))).first()[0] or 0) * 8 <= BROADCAST_BYTES:
        common = F.broadcast(common)
    return texts.join(common, "host", "left").select(
        "page_id", "url", own_text("text", "runs").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    texts = main_text(tables.read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
