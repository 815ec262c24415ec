"""Find benchmark passages in training documents by shared word n-grams, and remove them."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cosmoseg.llm import tables

WINDOW = 13
#: A document is contaminated if benchmark n-grams cover at least this share of its words.
SHARE = 0.05
#: The scan itself holds up to so many benchmark n-grams; the windows are joined with more.
IN_SCAN = 100_000
#: Of up to so many n-grams the join sends all hashes to every task, about 50 bytes each.
IN_BROADCAST = 2_000_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
HITS = "array<struct<start:int,size:int,code:bigint>>"


def _words(text: Column) -> Column:
    return tables.words(tables.ascii_lower(text), BETWEEN_WORDS)


def benchmark_grams(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(size, code, gram, items): the distinct word n-grams of the items, with their holders.

    ``code`` is the hash of the n-gram's words. An item shorter than the window is one n-gram;
    an item without words has none.
    """
    def of(words: Column) -> Column:
        size = F.least(F.size(words), F.lit(window))
        return F.when(size > 0, F.transform(
            F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.slice(words, i, size)))

    return (benchmark.select(F.col("item_id").cast("string").alias("item"),
                             F.explode(tables.let(_words(F.col("text")), of)).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items"))
            .select(F.size("words").alias("size"), F.xxhash64("words").alias("code"),
                    F.array_join("words", " ").alias("gram"), "items"))


def _find(grams: list[Row], words: Column) -> Column:
    """The windows of ``words`` that equal one of ``grams``: by hash, then by word.

    Each n-gram is looked for only around its longest word, which few documents hold.
    """
    found = F.array().cast(HITS)
    for size, rows in groupby(grams, lambda r: r["size"]):
        codes, texts = zip(*((r["code"], r["gram"]) for r in rows))
        rare = {max(text.split(" "), key=len) for text in texts}
        last = F.size(words) - size + 1
        near = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(*rare), i + 1)))
        starts = F.array_distinct(F.flatten(F.transform(near, lambda i: F.sequence(
            F.greatest(F.lit(1), i - size + 1), F.least(i, last)))))
        hits = F.filter(
            F.transform(starts, lambda i: F.struct(
                i.alias("start"), F.lit(size).alias("size"),
                F.xxhash64(F.slice(words, i, size)).alias("code"))),
            lambda x: x["code"].isin(*codes)
            & F.array_join(F.slice(words, x["start"], size), " ").isin(*texts))
        found = F.concat(found, F.when(last > 0, hits).otherwise(F.array().cast(HITS)))
    return found


def _covered(hits: Column) -> Column:
    """Number of words inside any of the windows, which may overlap."""
    step = F.aggregate(
        F.array_sort(hits), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["start"] + x["size"]
                                 - F.greatest(s["end"], x["start"]))).alias("n"),
            F.greatest(s["end"], x["start"] + x["size"]).alias("end")))
    return step["n"]


def _summary(words: Column, hits: Column) -> Column:
    return tables.let(hits, lambda hits: F.struct(
        F.size(words).cast("long").alias("n_words"),
        _covered(hits).cast("long").alias("n_hit"), hits.alias("hits")))


def scan(docs: DataFrame, grams: DataFrame, out: str) -> DataFrame:
    """``docs`` with a struct column ``out``: n_words, n_hit and the ``hits`` themselves.

    A projection without a shuffle: the windows of each text are looked up in a hash set of the
    benchmark's n-grams that goes to every task, and those found are compared word for word.
    A document word inside any window found counts as hit. Null texts have no words. With more
    n-grams than ``IN_SCAN`` the windows are found by ``scan_by_join``, with the same result.
    """
    if grams.count() > IN_SCAN:
        return scan_by_join(docs, grams, out)
    rows = grams.select("size", "code", "gram").sort("size", "code").collect()
    return docs.withColumn(out, tables.let(
        _words(F.col("text")), lambda words: _summary(words, _find(rows, words))))


def scan_by_join(docs: DataFrame, grams: DataFrame, out: str) -> DataFrame:
    """``scan`` for a benchmark of any size, in two passes over ``docs``.

    The first joins the hash of every window with those of the n-grams, of which few are left;
    the second compares these with the text, word for word.
    """
    row, near = f"{out}row", f"{out}near"
    docs = tables.stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    sizes = [r["size"] for r in grams.select("size").distinct().collect()]  # up to the window's

    def windows(words: Column) -> Column:
        return F.concat(*[
            F.when(F.size(words) >= size, F.transform(
                F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.struct(
                    i.alias("start"), F.lit(size).alias("size"),
                    F.xxhash64(F.slice(words, i, size)).alias("code"))))
            .otherwise(F.array().cast(HITS)) for size in sizes])

    codes = grams.select("code").distinct()
    if grams.count() <= IN_BROADCAST:
        codes = F.broadcast(codes)
    found = (docs.select(row, F.explode(tables.let(_words(F.col("text")), windows)).alias("w"))
             .select(row, "w.*").join(codes, "code", "left_semi")
             .join(grams.select("code", "gram"), "code")
             .groupBy(row).agg(F.collect_list(F.struct("start", "size", "code", "gram")).alias(near)))

    def equal(words: Column) -> Column:
        same = F.filter(near, lambda x: F.array_join(
            F.slice(words, x["start"], x["size"]), " ") == x["gram"])
        hits = F.transform(same, lambda x: F.struct(x["start"], x["size"], x["code"]))
        return _summary(words, F.coalesce(hits.cast(HITS), F.array().cast(HITS)))

    return (docs.join(tables.stored(found, "windows-found"), row, "left")
            .withColumn(out, tables.let(_words(F.col("text")), equal)).drop(row, near))


def is_contaminated(found: str, share: float = SHARE) -> Column:
    """Whether the words hit are at least ``share`` of the document, and not none."""
    hit, words = F.col(found)["n_hit"], F.col(found)["n_words"]
    return (hit > 0) & (hit >= F.lit(share) * words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        share: float = SHARE) -> DataFrame:
    """``docs`` without the contaminated documents; the others keep all columns and their text."""
    grams = tables.stored(benchmark_grams(benchmark, window), "benchmark-grams")
    found = "contamination__"
    return scan(docs, grams, found).filter(~is_contaminated(found, share)).drop(found)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  share: float = SHARE) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated): one row per row of ``docs``.

    ``items`` lists the benchmark items whose n-grams occur in the document, sorted as strings;
    items without an id are not listed. Repeated rows are each judged. Other columns of either
    table are not read.
    """
    grams = tables.stored(benchmark_grams(benchmark, window), "benchmark-grams")
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    found = scan(numbered, grams, "found").select(
        "row", "doc_id", "found.n_words", "found.n_hit",
        is_contaminated("found", share).alias("contaminated"),
        F.explode_outer(F.array_distinct("found.hits.code")).alias("code"))
    held = grams.select("code", "items")
    if grams.count() <= IN_SCAN:
        held = F.broadcast(held)
    return (found.join(held, "code", "left")
            .groupBy("row", "doc_id", "n_words", "n_hit", "contaminated")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("doc_id", "n_words", "n_hit", "items", "contaminated"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found in it."""
    found = contamination(tables.read(spark, folder, "documents"),
                          tables.read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated")
