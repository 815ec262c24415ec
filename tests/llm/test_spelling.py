"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from cosmoseg.llm import spelling


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def variants(texts, min_length, min_count):
    words = Counter()
    for text in texts:
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words.update(w for w in re.findall("[a-zÀ-ÿ]+", plain) if len(w) >= min_length)
    words = {w: n for w, n in words.items() if n >= min_count}
    found = {}
    for w, n in words.items():
        near = sorted((-words[x], x) for x in words if one_letter_apart(w, x))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        found[w] = [n, len(near), form, words.get(form)]
    for w, row in found.items():
        root = w
        while found[root][2]:
            root = found[root][2]
        row.append(root)
    return sorted((w, *row) for w, row in found.items())


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(2, 6))) for _ in range(150)]
    words += ["Àbab", "ABAB", "aaaa", "aaa", "aa", "a" * 3000, "a" * 3001]
    texts = [" ".join(rng.choice(words[:rng.choice([3, 20, 157])]) for _ in range(60)) for _ in range(120)]
    texts += [None, "", " 123 ", *["a" * 3000 + "." + "a" * 3001] * 4]
    texts += ["colour " * 130 + "colou " * 26 + "colo " * 5]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "n long, text string")
    got = spelling.spelling_variants(docs.repartition(7), 3, 4).select(
        "word", "n", "n_near", "form", "form_n", "root").collect()
    assert sorted(map(tuple, got)) == variants(texts, 3, 4)
    assert any(r.form and r.form != r.root for r in got)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def test_long_words_that_begin_or_end_alike_meet(spark):
    # Made-up words that differ only after, or before, more letters than tasks are parted by.
    alike = "abcdefghij" * 3
    ends = [x + y for x in "abcdefgh" for y in "abcdefgh"]
    words = [alike + end for end in ends] + [end + alike for end in ends]
    docs = spark.createDataFrame([(" ".join(words),)] * 4, "text string")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        got = spelling.spelling_variants(docs, 3, 4).select("word", "n", "n_near", "form", "form_n", "root").collect()
    finally:
        spark.conf.set(coalesce, before)
    assert sorted(map(tuple, got)) == variants([" ".join(words)] * 4, 3, 4)
