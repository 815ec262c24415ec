"""Text quality rules whose limits follow from quantile sketches of each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosmoseg.llm import tables

MIN_WORDS = 20
#: Percent of words that may lie in repeated word windows.
MAX_REPEATED = 30
WINDOW = 8
#: The limits of the wider group weigh as much in a group's own as so many of its documents.
WIDER = 20
#: Quantile sketches count values in buckets, each reaching this much higher than the last from LEAST on.
STEP, LEAST = 0.01, 1e-4
#: Limits lie this many interquartile ranges above the third quartile ...
FENCE = 3.0
#: ... and an interquartile range counts as at least this much, so that a measure which is
#: alike in nearly all documents of a group does not reject slight deviations.
MEASURES = {"symbol_share": 0.02, "dup_line_share": 0.2, "word_length": 1.0}


def _repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside a window of ``window`` (a power of two) words found twice or more.

    Window hashes come from hashes of half windows; only texts in which some hash repeats are
    sorted to find the windows' places.
    """
    def joined(half: int):
        return lambda h: F.zip_with(h, F.slice(h, half + 1, F.size(h)),
                                    lambda a, b: F.xxhash64(a, b))

    codes, half = F.transform(words, lambda w: F.xxhash64(w)), 1
    while half < window:
        codes, half = tables.let(codes, joined(half)), 2 * half

    def places(by_code: Column) -> Column:
        same = F.filter(by_code, lambda x, i: (x["code"] == F.get(by_code, i - 1)["code"])
                        | (x["code"] == F.get(by_code, i + 1)["code"]))
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                          lambda a, b: F.least(F.lit(window), F.coalesce(b - a, F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda n, x: n + x)

    def count(whole: Column) -> Column:
        by_code = F.array_sort(F.transform(
            whole, lambda code, i: F.struct(code.alias("code"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(whole)) == F.size(whole), 0).otherwise(
            tables.let(tables.let(by_code, places), covered))

    return F.when(F.size(words) <= window, 0).otherwise(
        tables.let(F.slice(codes, 1, F.size(words) - window + 1), count))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, counts): what the rules look at, one row per row of ``docs``.

    Counted over the whole text; a null text has no words and counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\r\f\v", "")) > 0)
    counted = tables.let(tables.words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))
    return docs.select(
        "doc_id", "lang", "source", counted.alias("c"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long")
        .alias("n_symbols"),
        tables.let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        F.size(lines).alias("n_lines"),
    ).select("doc_id", "lang", "source", "c.*", "n_symbols", "n_dup_lines", "n_lines")


def sketch(measured: DataFrame) -> DataFrame:
    """(lang, source, measure, bucket, n): a quantile sketch of every measure for each group.

    Sketches are merged by adding their counts. As these are whole numbers, any order gives the same
    limits, also after a lost task. A group has some hundred buckets, however many documents it holds.
    """
    bucket = lambda m: F.greatest(F.ceil(F.log(F.greatest(m, F.lit(LEAST)) / LEAST) / F.log1p(F.lit(STEP))),
                                  F.lit(0)).cast("int")
    values = F.array(*[F.struct(F.lit(m).alias("measure"), bucket(F.col(m)).alias("bucket")) for m in MEASURES])
    return (measured.select("lang", "source", F.explode(values).alias("x"))
            .groupBy("lang", "source", "x.measure", "x.bucket").agg(F.count("*").alias("n")))


def fences(sketches: DataFrame, *keys: str) -> DataFrame:
    """(keys, n, max_<measure>): the limits that follow from the merged sketches of each group."""
    groups = Window.partitionBy(*keys, "measure")
    merged = (sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
              .withColumn("upto", F.sum("n").over(groups.orderBy("bucket")))
              .withColumn("total", F.sum("n").over(groups)))

    def quantile(share: float) -> Column:
        place = F.min(F.when(F.col("upto") >= share * F.col("total"), F.col("bucket")))
        return F.when(place == 0, 0.0).otherwise(LEAST * F.pow(F.lit(1 + STEP), place))

    def fence(m: str, least: float) -> Column:
        spread = F.greatest(F.col("high") - F.col("low"), F.lit(least))
        return F.max(F.when(F.col("measure") == m, F.col("high") + FENCE * spread)).alias(f"max_{m}")

    return (merged.groupBy(*keys, "measure").agg(
        F.max("total").alias("n"), quantile(0.25).alias("low"), quantile(0.75).alias("high"))
        .groupBy(*keys).agg(F.max("n").alias("n"), *[fence(m, x) for m, x in MEASURES.items()]))


def limits(measured: DataFrame) -> DataFrame:
    """(limit_lang, limit_source, limits): the upper limit of every measure for each group.

    One pass builds a sketch per language and source; merging those gives the limits per language and
    over all documents. The fewer documents a group has, the nearer its limits are to the wider ones.
    """
    sketches = tables.stored(sketch(measured), "sketches")

    def blended(narrow: str, wide: str) -> list[Column]:
        n = F.col(f"{narrow}.n")
        return [((n * F.col(f"{narrow}.max_{m}") + WIDER * F.col(f"{wide}.max_{m}")) / (n + WIDER))
                .alias(f"max_{m}") for m in MEASURES]

    every = fences(sketches).alias("every")  # one row
    langs = fences(sketches, "lang").alias("own").crossJoin(F.broadcast(every)).select(
        "own.lang", *blended("own", "every")).alias("wide")
    groups = fences(sketches, "lang", "source").alias("own")
    return groups.join(langs, F.col("own.lang").eqNullSafe(F.col("wide.lang"))).select(
        F.col("own.lang").alias("limit_lang"), F.col("own.source").alias("limit_source"),
        F.struct(*blended("own", "wide")).alias("limits"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: counts, ``base_failed``, the measures and ``kept``.

    Fixed rules reject texts that are too short or repeat themselves. The others are kept unless
    a measure lies above the limit of their language and source; a null language or source is a
    group of its own. Columns other than doc_id, text, lang and source are not read.
    """
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    measured = tables.stored(
        measure(docs)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
        .withColumn("symbol_share", share(F.col("n_symbols"), F.col("word_chars")))
        .withColumn("dup_line_share", share(F.col("n_dup_lines"), F.col("n_lines")))
        .withColumn("word_length", share(F.col("word_chars"), F.col("n_words"))), "quality")
    sane = F.lit(True)
    for m in MEASURES:
        sane &= F.col(m) <= F.col("limits")[f"max_{m}"]
    return (measured.join(limits(measured), F.col("lang").eqNullSafe(F.col("limit_lang"))
                          & F.col("source").eqNullSafe(F.col("limit_source")), "left")
            .withColumn("kept", ~F.col("base_failed") & sane)
            .drop("limit_lang", "limit_source"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts of every document and whether it is good enough to train on."""
    judged = judge_quality(tables.read(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", *MEASURES)
