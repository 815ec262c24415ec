"""Group spelling variants: rare words one letter away from a much more frequent one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cosmoseg.llm import tables

LETTERS = "a-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 6, 5
#: A word's form is at least this many times as frequent.
MORE = 5
#: Distinct words that a task counts before it passes them on.
HELD = 500_000
#: Tries are cut between tasks only where words differ in their first so many letters.
CUT = 20


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of letters in ``text`` with A-Z in lower case, frequent and long enough.

    Each task counts its own texts first, so a word in every text costs a row a task. Null texts
    have no words.
    """
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def row_batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # bytes.lower changes A-Z alone
                counts.update(runs.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > HELD:
                    yield row_batch()
                    counts.clear()
        yield row_batch()

    return (docs.select("text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def number_trie(words: DataFrame, column: str, out: str) -> DataFrame:
    """``words`` with ``out``: the trie node of every beginning of the word, from the empty one on.

    ``column`` holds distinct words. Sorted, they are dealt out in stretches, and each task numbers
    the nodes of its stretch as they first appear. Words that begin with the same ``CUT`` letters are
    in one stretch, so only shorter beginnings of the words at the cuts are in several; those are
    numbered beforehand.
    """
    ranged = tables.stored(words.repartitionByRange(F.substring(column, 1, CUT))
                           .withColumn("part", F.spark_partition_id()), "stretches")
    cuts = ranged.groupBy("part").agg(F.substring(F.min(column), 1, CUT).alias("cut")).collect()
    shared = {x: k for k, x in enumerate(sorted(
        {r["cut"][:k] for r in cuts for k in range(len(r["cut"]) + 1)} | {""}))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, path, new = None, "", [0], 0
        for batch in batches:
            nodes = []
            for here, word in zip(batch.column("part").to_pylist(), batch.column(column).to_pylist()):
                if here != part:
                    part, last, path, new = here, "", [0], (here + 1) << 40
                same = 0
                while same < len(last) and same < len(word) and last[same] == word[same]:
                    same += 1
                del path[same + 1:]
                for k in range(same + 1, len(word) + 1):
                    node = shared.get(word[:k]) if path[-1] < len(shared) else None
                    if node is None:
                        new += 1
                        node = new
                    path.append(node)
                nodes.append(path.copy())
                last = word
            yield batch.append_column(out, pa.array(nodes, pa.list_(pa.int64())))

    schema = StructType([*ranged.schema.fields, StructField(out, ArrayType(LongType()))])
    return (ranged.repartition("part").sortWithinPartitions("part", column)
            .mapInArrow(run, schema).drop("part"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of words that differ by one letter put in, left out or replaced.

    A word without its letter at one place is a pair of nodes: that of the beginning before it, in
    the trie of all words, and that of the end after it, in the trie of reversed words. Two words
    with the same pair differ in that letter alone. A word that has the pair with nothing between
    lacks the letter. Nodes stand for equal text, so the join is exact, and no more words share a
    pair than there are letters. Every pair is given both ways.
    """
    numbered = number_trie(words.select("word"), "word", "ahead")
    numbered = tables.stored(
        number_trie(numbered.withColumn("reversed", F.reverse("word")), "reversed", "behind")
        .select(F.element_at("ahead", -1).alias("id"), "word", "ahead", F.reverse("behind").alias("behind")),
        "tries")
    # behind[k] now is the node of the end from letter k on
    whole = numbered.select("id", F.explode(F.arrays_zip("ahead", "behind")).alias("at")).select(
        "id", F.col("at.ahead").alias("ahead"), F.col("at.behind").alias("behind"), F.lit(0).alias("kind"))
    # of equal letters in a row, leaving out any gives the same word: only the first counts for that
    letters = F.split("word", "")
    skipped = (numbered
               .select("id", "ahead", "behind", F.posexplode(F.transform(
                   letters, lambda x, k: F.when(x.eqNullSafe(F.get(letters, k - 1)), 2).otherwise(1)))
                   .alias("k", "kind"))
               .filter(F.col("k") < F.size("ahead") - 1)
               .select("id", F.get("ahead", "k").alias("ahead"), F.get("behind", F.col("k") + 1).alias("behind"),
                       "kind"))
    pairs = tables.stored(whole.unionByName(skipped), "node-pairs")
    other = pairs.select("ahead", "behind", F.col("id").alias("near"), F.col("kind").alias("near_kind"))
    links = pairs.join(other, ["ahead", "behind"]).filter(
        (F.col("id") != F.col("near")) & (F.abs(F.col("kind") - F.col("near_kind")) < 2))
    names = numbered.select("id", "word")
    return (links.select("id", "near").join(names, "id")
            .join(names.select(F.col("id").alias("near"), F.col("word").alias("near_word")), "near")
            .select("word", F.col("near_word").alias("near")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends.

    Each round doubles the way gone. Forms grow more frequent by a factor each step, so there are
    no circles and few rounds.
    """
    roots = tables.stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = tables.stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      more: int = MORE) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every frequent enough word of ``docs``.

    ``n_near`` counts the words one letter away. The most frequent of them (of equals the first in
    code-point order) is the word's ``form`` if it is ``more`` times as frequent; else the form is
    null. ``root`` is where following forms ends: the word itself if it has none. Texts without
    words, or no texts at all, add nothing.
    """
    words = tables.stored(count_words(docs, min_length, min_count), "words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (near_words(words).join(counts, "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n")))
    is_form = F.col("near_n") >= more * F.col("n")
    found = tables.stored(
        words.join(best, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")),
        "variants")
    return (found.join(_roots(found.filter("form is not null")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))
