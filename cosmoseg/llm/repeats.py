"""Delete runs of lines that repeat earlier text, within a document or across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosmoseg.llm import tables

MIN_WORDS = 50
#: What to delete is sent to all tasks up to so many bytes; more is joined.
BROADCAST_BYTES = 32_000_000
#: Names with a larger share of all rows than this, such as that of the blank line, are looked up in
#: every task, as there are few; rows of all others are joined.
FREQUENT = 0.001


def _key() -> Column:
    """Rows with the same id and text are one document."""
    return F.xxhash64("doc_id", "text")


def _repeating(names: DataFrame) -> DataFrame:
    """The rows of a stored table whose ``name`` occurs more than once."""
    often = tables.stored(names.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1"), "often")
    frequent = F.col("n") > FREQUENT * names.count()
    known = F.broadcast(often.filter(frequent).select("name"))  # at most 1 / FREQUENT rows
    return names.join(known, "name", "left_semi").unionByName(
        names.join(known, "name", "left_anti").join(often.filter(~frequent).select("name"), "name", "left_semi"))


def repeating_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, doc_id, at, name, words, left): lines that occur twice or more, in long runs of such.

    ``name`` is the line's hash, ``left`` the number of lines to the end of its run. Runs of
    fewer than ``min_words`` words are left out.
    """
    lines = (docs.select(_key().alias("doc"), "doc_id", "text").dropDuplicates(["doc"])
             .select("doc", "doc_id", F.posexplode(F.transform(F.split("text", "\n"), lambda x: F.struct(
                 F.xxhash64(F.trim(x)).alias("name"), F.size(tables.words(x)).alias("words"))))
                 .alias("at", "line"))
             .select("doc", "doc_id", "at", "line.name", "line.words"))
    repeated = _repeating(tables.stored(lines, "lines"))
    order = Window.partitionBy("doc").orderBy("at")
    run = Window.partitionBy("doc", "run")
    return (repeated.withColumn("run", F.col("at") - F.row_number().over(order))
            .withColumn("left", F.max("at").over(run) - F.col("at") + 1)
            .withColumn("total", F.sum("words").over(run)).filter(F.col("total") >= min_words)
            .select("doc", "doc_id", "at", "name", "words", "left"))


def block_names(lines: DataFrame, longest: int) -> DataFrame:
    """(doc, at, level, block): names of the blocks of 2**level lines that occur twice or more.

    Prefix doubling: the name of 2n lines from a place on follows from the names of n lines there
    and n lines further on, for as long as names repeat. All suffixes with one name are an
    interval of the suffix array whose common prefix has at least that length. Only an interval's
    members and first place count here, not its order among the others, so names are hashes, and
    no round sorts all suffixes.
    """
    names = [tables.stored(lines.select("doc", "at", "name", "left"), "names")]
    while (size := 1 << len(names)) <= longest:
        ahead = names[-1].select("doc", (F.col("at") - size // 2).alias("at"),
                                 F.col("name").alias("next"))
        longer = tables.stored(_repeating(tables.stored(
            names[-1].filter(F.col("left") >= size).join(ahead, ["doc", "at"])
            .select("doc", "at", F.xxhash64("name", "next").alias("name"), "left"), "blocks")), "names")
        if longer.isEmpty():
            break
        names.append(longer)
    every = None
    for level, one in enumerate(names):
        one = one.select("doc", "at", F.lit(level).alias("level"), F.col("name").alias("block"))
        every = one if every is None else every.union(one)
    return every


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(doc, doc_id, from, to): from and up to each line, the fewest lines with enough words.

    Where lines run just to ``min_words``, a copy's do too, so copies have equal ranges. Those
    inside a longer run cover all of it.
    """
    run = Window.partitionBy("doc", "run").orderBy("at")
    summed = (lines.withColumn("run", F.col("at") + F.col("left"))
              .withColumn("sum", F.sum("words").over(run).cast("long"))
              .withColumn("before", F.col("sum") - F.col("words")))
    whole = Window.partitionBy("doc", "run")
    after = whole.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing)
    ahead = whole.orderBy("sum").rangeBetween(Window.unboundedPreceding, -min_words)
    ends = (summed.withColumn("next", F.min("at").over(after))
            .withColumn("last", F.max("at").over(ahead))
            .withColumn("total", F.max("sum").over(whole))
            .withColumn("start", F.min("at").over(whole)))
    down = F.when(F.col("next").isNotNull(), F.col("next") - 1).when(
        F.col("total") - F.col("before") >= min_words, F.col("run") - 1)
    up = F.when(F.col("last").isNotNull(), F.col("last") + 1).when(
        F.col("sum") >= min_words, F.col("start"))
    return (ends.select("doc", "doc_id", F.explode(F.array(
                F.struct(F.col("at").alias("from"), down.alias("to")),
                F.struct(up.alias("from"), F.col("at").alias("to")))).alias("x"))
            .select("doc", "doc_id", "x.*").dropna(subset=["from", "to"]).distinct())


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, cuts): per document the line ranges (from, to) that repeat earlier text.

    A range of n lines is named by the two blocks of the largest power of two that cover it.
    Ranges of one name lie in one interval of the suffix array; all but the first are copies.
    """
    lines = tables.stored(repeating_lines(docs, min_words), "runs")
    runs = tables.stored(shortest_runs(lines, min_words)
                         .withColumn("size", F.col("to") - F.col("from") + 1), "ranges")
    blocks = block_names(lines, runs.agg(F.max("size")).head()[0] or 0)
    place = F.struct("doc_id", "doc", "from")
    level = F.length(F.bin("size")) - 1
    named = (runs.withColumn("level", level)
             .join(blocks.withColumnRenamed("at", "from"), ["doc", "from", "level"])
             .withColumn("at", F.col("to") + 1 - F.expr("shiftleft(1, level)"))
             .join(blocks.withColumnRenamed("block", "end"), ["doc", "at", "level"])
             .select("doc", "doc_id", "from", "to",
                     F.xxhash64("size", "block", "end").alias("name")))
    first = (named.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("name", "first"))
    copies = named.join(first, "name").filter(F.col("first") < place)
    before = Window.partitionBy("doc").orderBy("from", "to")
    reach = F.max("to").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (copies.withColumn("new", F.coalesce((F.col("from") > reach + 1).cast("int"), F.lit(1)))
            .withColumn("cut", F.sum("new").over(before))
            .groupBy("doc", "cut").agg(F.min("from").alias("from"), F.max("to").alias("to"))
            .groupBy("doc").agg(F.collect_list(F.struct("from", "to")).alias("cuts")))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS,
                        removed: str | None = None) -> DataFrame:
    """``docs`` without runs of lines of ``min_words`` words or more that occur earlier.

    Earlier means in a document with a smaller doc_id, or further up in the same one; the first
    copy of a run stays, as do shorter runs however often they occur. Lines count as equal if
    they differ only in spaces at their ends. Documents that keep no words are dropped; null and
    empty texts stay as they are. ``removed`` names a column for the number of lines deleted, with
    which documents that keep no words stay as well.
    """
    key, cuts = "repeats__key", "repeats__cuts"  # names that ``docs`` will not have
    found = tables.stored(later_copies(docs, min_words).toDF(key, cuts), "cuts")
    if (found.agg(F.sum(16 * F.size(cuts) + 64)).first()[0] or 0) <= BROADCAST_BYTES:
        found = F.broadcast(found)
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x, i: ~F.exists(
        cuts, lambda c: (c["from"] <= i) & (i <= c["to"])))
    gone = F.aggregate(cuts, F.lit(0), lambda n, c: n + c["to"] - c["from"] + 1)
    joined = docs.withColumn(key, _key()).join(found, key, "left")
    text = F.when(F.col(cuts).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    rest = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns]
    if removed:
        return joined.select(*rest, F.coalesce(gone, F.lit(0)).cast("long").alias(removed))
    words_left = F.length(F.translate(text, " \t\r\n\f\v", "")) > 0
    return joined.filter(F.col(cuts).isNull() | words_left).select(*rest)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated passages, and how many lines were deleted."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, removed="n_removed")
