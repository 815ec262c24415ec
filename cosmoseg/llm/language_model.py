"""An n-gram language model with interpolated modified Kneser-Ney smoothing, and its scores."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoseg.llm import tables
from cosmoseg.llm.shared_arrays import map_array, write_array
from cosmoseg.llm.sorted_table import Table, table_of
from cosmoseg.llm.toxicity import held_out
from cosmoseg.session import scratch_path

#: A token is judged by the ORDER - 1 tokens before it.
ORDER = 3
#: The token after the last word; before the first word stands START. UNKNOWN is the number of a
#: token that training hasn't seen; numbers of the others begin at FIRST.
END, START = np.uint64(1), np.uint64(2)
UNKNOWN, FIRST = np.uint64(0), np.uint64(3)
#: Tokens handled at once, and characters of text for each part of the model.
TOKENS, PART = 1 << 20, 12_000_000

NUMBER = np.dtype([("key", "<u8"), ("rank", "<u4")])
GRAM = np.dtype([("n", "<u4")])
CONTEXT = np.dtype([("total", "<u8"), ("ones", "<u4"), ("twos", "<u4"), ("more", "<u4")])


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens of the texts, and the number in each text with its end."""
    code, flat, sizes = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = text.encode().lower().split() if text else []
        flat += map(code, words)
        flat.append(1)
        sizes.append(len(words) + 1)
    return np.array(flat, np.uint64), np.array(sizes, np.int64)


def befores(words: np.ndarray, sizes: np.ndarray, order: int = ORDER) -> np.ndarray:
    """A row of the tokens one before each, one of those two before, ...; START before a text."""
    out = np.full((order - 1, len(words)), START)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for k in range(1, order):
        inside = np.flatnonzero(place >= k)
        out[k - 1, inside] = words[inside - k]
    return out


def pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    key = (before ^ (word >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    return (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def context_key(before: np.ndarray) -> np.ndarray:
    """One hash for the tokens before each place, given as by ``befores``."""
    key = pair_key(START, before[0])
    for further in before[1:]:
        key = pair_key(further, key)
    return key


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most 1,000 texts or about ``TOKENS`` tokens."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            n = 1000
            while n > 1 and batch.slice(at, n).nbytes > 6 * TOKENS:
                n //= 2
            yield batch.slice(at, n)
            at += n


def discounts(counts: list[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, given how many n-grams occur 1 to 4 times."""
    n1, n2, n3, n4 = counts
    if not min(counts):
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    taken = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(taken, 0, [0, 1, 2, 3])


class Model(NamedTuple):
    """Where the sorted arrays lie, in ``parts`` by hash, and the corpus-wide sums."""

    path: str
    order: int
    parts: int
    total: int  # training tokens
    distinct: int  # distinct tokens
    pairs: int  # distinct pairs
    counts: list[list[int]]  # for 1, 2, ... tokens: how many n-grams count 1, 2, 3 and 4
    many: int  # tokens after more than two distinct ones


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(40)).astype(np.int64) % parts


@lru_cache(maxsize=16)
def _mapped(path: str, kind: str, parts: int, dtype: np.dtype) -> list[np.ndarray]:
    return [map_array(f"{path}/{kind}/{k}", dtype) for k in range(parts)]


@lru_cache(maxsize=16)
def _tables(path: str, kind: str, parts: int) -> list[Table]:
    record = GRAM if kind.startswith("grams") else CONTEXT
    return [Table(data, record) for data in _mapped(path, kind, parts, np.dtype("u1"))]


def _by_part(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs and its places, in order."""
    order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")  # small numbers sort fast
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    return ((k, order[a:b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b)


def look_up(model: Model, kind: str, keys: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The record of each key, all zero where there is none."""
    tables_ = _tables(model.path, kind, model.parts)
    out = np.zeros(len(keys), tables_[0].kinds.dtype)
    for k, chosen in _by_part(part, model.parts):
        out[chosen] = tables_[k].find(keys[chosen])
    return out


def numbered(path: str, parts: int, words: np.ndarray) -> np.ndarray:
    """The numbers of hashed tokens; frequent ones are small."""
    distinct, place = np.unique(words, return_inverse=True)
    numbers = np.full(len(distinct), UNKNOWN)
    arrays = _mapped(path, "numbers", parts, NUMBER)
    for k, chosen in _by_part(part_of(distinct, parts), parts):
        if len(array := arrays[k]):
            found = array[np.minimum(np.searchsorted(array["key"], distinct[chosen]), len(array) - 1)]
            hit = found["key"] == distinct[chosen]
            numbers[chosen[hit]] = found["rank"][hit].astype(np.uint64) * np.uint64(parts) + np.uint64(k) + FIRST
    numbers[distinct == START] = START
    return numbers[place].reshape(words.shape)


def log_probabilities(model: Model, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 P(word | before) for each place, and how often the word occurs in training.

    ``before`` has a row for the tokens one before, one for those two before, and so on; with
    fewer rows than the model's order takes, the model of that lower order answers.
    """
    numbers = numbered(model.path, model.parts, np.vstack([before, word]))
    return _judged(model, numbers[:-1], numbers[-1])


def _judged(model: Model, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``log_probabilities`` of numbered tokens."""
    words, place = np.unique(word, return_inverse=True)
    n, after = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    known = np.flatnonzero(words >= FIRST)
    rank, part = np.divmod((words[known] - FIRST).astype(np.int64), model.parts)
    for k, chosen in _by_part(part, model.parts):
        n[known[chosen]] = _mapped(model.path, "counts", model.parts, np.dtype("<u8"))[k][rank[chosen]]
        after[known[chosen]] = _mapped(model.path, "befores", model.parts, np.dtype("<u4"))[k][rank[chosen]]
    cut = discounts(model.counts[0])
    ones, twos = model.counts[0][:2]
    spare = (cut[1] * ones + cut[2] * twos + cut[3] * model.many) / max(model.pairs, 1)
    if not model.pairs:
        spare = 1.0
    likely = ((after - cut[np.minimum(after, 3)]) / max(model.pairs, 1) + spare / (model.distinct + 1))[place]

    for size in range(2, len(before) + 2):
        context = context_key(before[:size - 1])
        contexts, at = np.unique(context, return_inverse=True)
        seen = look_up(model, f"contexts{size}", contexts, part_of(contexts, model.parts))[at]
        grams = look_up(model, f"grams{size}", pair_key(context, word), part_of(context, model.parts))["n"]
        cut, total = discounts(model.counts[size - 1]), np.maximum(seen["total"], 1)
        left = np.where(seen["total"] > 0, (cut[1] * seen["ones"] + cut[2] * seen["twos"]
                                            + cut[3] * seen["more"]) / total, 1.0)
        likely = (grams - cut[np.minimum(grams, 3)]) / total + left * likely
    return np.log10(likely), n[place]


def _of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal sorted keys begins, and the sum of its values."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return first, np.add.reduceat(values, first) if len(first) else values[:0]


def _combined(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of the distinct n-grams, and their rows with counts added up.

    An n-gram is a column: its last token, the tokens before that from near to far, and a count.
    """
    code = pair_key(context_key(rows[1:-1]), rows[0]) if len(rows) > 2 else rows[0]
    order = np.argsort(code)
    first, n = _summed(code[order], rows[-1][order])
    out = rows[:, order[first]]
    out[-1] = n
    return code[order[first]], out


def _packed(rows: np.ndarray) -> bytes:
    """Sorted n-grams, compressed byte by byte: numbers of frequent tokens have few."""
    near = min(1, len(rows) - 2)
    rows = rows.copy()
    rows[near, 1:] -= rows[near, :-1].copy()
    dtype = np.dtype("<u4" if rows.max() < 1 << 32 else "<u8")
    data = rows.astype(dtype).view("u1").reshape(len(rows), -1, dtype.itemsize).transpose(0, 2, 1).tobytes()
    return np.array([len(data), dtype.itemsize]).tobytes() + pa.compress(data, "zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    length, width = np.frombuffer(packed, np.int64, 2).tolist()
    data = np.frombuffer(pa.decompress(packed[16:], length, "zstd", asbytes=True), "u1")
    rows = np.ascontiguousarray(data.reshape(size + 1, width, -1).transpose(0, 2, 1))
    rows = rows.view(f"<u{width}")[:, :, 0].astype(np.uint64)
    near = min(1, size - 1)
    rows[near] = np.cumsum(rows[near])
    return rows


def _dealt(rows: np.ndarray, part: np.ndarray) -> tuple[list[int], list[bytes]]:
    """The parts that n-grams go to, and the bytes for each."""
    order = np.lexsort((*(rows[-2:0:-1] if len(rows) > 2 else rows[:1]), part))  # by the nearest token before
    found, first = np.unique(part[order], return_index=True)
    return found.tolist(), [_packed(x) for x in np.split(rows[:, order], first[1:], axis=1)]


def _received(column: pd.Series, size: int) -> np.ndarray:
    return np.concatenate([_unpacked(x, size) for x in column], axis=1)


def _gathered(batches: Iterator[pa.RecordBatch], prepare, send) -> Iterator[pa.RecordBatch]:
    """``send`` of what ``prepare`` makes of the texts' tokens, for some two million tokens at once."""
    def sent() -> pa.RecordBatch:
        part, rows = send(np.concatenate(waiting, axis=1))
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(rows)], ["part", "grams"])

    waiting, size = [], 0
    for batch in slices(batches):
        words, sizes = tokens(batch.column(0).to_pylist())
        waiting.append(prepare(words, sizes))
        size += len(words)
        if size >= 2 * TOKENS:
            yield sent()
            waiting, size = [], 0
    if waiting:
        yield sent()


def train(docs: DataFrame, path: str, order: int = ORDER) -> Model:
    """Counts all n-grams of up to ``order`` tokens of ``docs`` and writes the model below ``path``.

    A first pass numbers the tokens, frequent ones low, so that n-grams take little room. Then each
    task counts the longest n-grams of its own texts and sends those of one context to one part;
    parts grow in number with the text. There each distinct n-gram gives one count to the n-gram
    without its first token, which goes to the part of its own context, down to single tokens.
    Nothing but the model itself is stored.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    parts = 1 + int((docs.agg(F.sum(F.length("text"))).head()[0] or 0) // PART)

    def to_number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send(rows: np.ndarray) -> tuple[list[int], list[bytes]]:
            rows = _combined(rows)[1]
            return _dealt(rows, part_of(rows[0], parts))
        return _gathered(batches, lambda words, _: np.stack([words, np.ones_like(words)]), send)

    def number(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        words, (_, n) = _combined(_received(group["grams"], 1))
        by_count = np.argsort(n)[::-1]
        numbers = np.empty(len(words), NUMBER)
        numbers["key"] = words
        numbers["rank"][by_count] = np.arange(len(words))
        write_array(f"{path}/numbers/{key[0]}", numbers)
        write_array(f"{path}/counts/{key[0]}", n[by_count])
        return pd.DataFrame({"total": [int(n.sum())], "distinct": [len(words)]})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def prepare(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            words = numbered(path, parts, words)
            return np.vstack([words, befores(words, sizes, order), np.ones_like(words)])

        def send(rows: np.ndarray) -> tuple[list[int], list[bytes]]:
            rows = _combined(rows)[1]
            return _dealt(rows, part_of(context_key(rows[1:-1]), parts))
        return _gathered(batches, prepare, send)

    def merging(size: int):
        def merged(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            if key[0] < 0:  # counts of longer n-grams
                return group
            code, rows = _combined(_received(group["grams"], size))
            n = rows[-1].astype(np.uint32)
            write_array(f"{path}/grams{size}/{key[0]}", table_of(code, n.view(GRAM)))

            context = context_key(rows[1:-1])
            by_context = np.argsort(context)
            context, by_n = context[by_context], n[by_context]
            first, total = _summed(context, by_n.astype(np.uint64))
            contexts = np.empty(len(first), CONTEXT)
            contexts["total"] = total
            for name, is_so in (("ones", by_n == 1), ("twos", by_n == 2), ("more", by_n > 2)):
                contexts[name] = _summed(context, is_so.astype(np.uint32))[1]
            write_array(f"{path}/contexts{size}/{key[0]}", table_of(context[first], contexts))

            shorter = _combined(np.vstack([rows[:size - 1], np.ones_like(code)]))[1]
            part, shorter = _dealt(shorter, part_of(context_key(shorter[1:-1]), parts) if size > 2 else
                                   ((shorter[0] - FIRST) % np.uint64(parts)).astype(np.int64))
            return pd.DataFrame({"part": [-size, *part], "grams": [None, *shorter],
                                 "counts": [_of_counts(n), *[None] * len(part)]})
        return merged

    def joined(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            counts, pairs, many = np.sum(group["counts"].tolist(), axis=0).tolist(), 0, 0
        else:
            _, (words, n) = _combined(_received(group["grams"], 1))
            after = np.zeros(len(words), np.uint32)
            after[((words - FIRST) // np.uint64(parts)).astype(np.int64)] = n
            write_array(f"{path}/befores/{key[0]}", after)
            counts, pairs, many = _of_counts(after), int(n.sum()), int((n > 2).sum())
        return pd.DataFrame({"size": [max(1, -key[0])], "counts": [counts], "pairs": [pairs], "many": [many]})

    texts = docs.select("text")
    words = texts.mapInArrow(to_number, "part int, grams binary").groupBy("part").applyInPandas(
        number, "total long, distinct long").toPandas()
    if words.empty:
        return Model(path, order, 0, 0, 0, 0, [[0] * 4] * order, 0)
    grams = texts.mapInArrow(counted, "part int, grams binary").withColumn(
        "counts", F.lit(None).cast("array<long>"))
    for size in range(order, 1, -1):
        grams = grams.groupBy("part").applyInPandas(
            merging(size), "part int, grams binary, counts array<long>")
    sums = grams.groupBy("part").applyInPandas(
        joined, "size int, counts array<long>, pairs long, many long").toPandas()
    counts = [np.sum(sums["counts"][sums["size"] == size].tolist(), axis=0).tolist() for size in range(1, order + 1)]
    return Model(path, order, parts, int(words["total"].sum()), int(words["distinct"].sum()),
                 int(sums["pairs"].sum()), counts, int(sums["many"].sum()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score): one row per row of ``docs``.

    ``score`` is the log10 probability of the whole text and its end, so the perplexity is
    10 ** (-score / n_tokens); ``base_score`` is that of single tokens with 0.1 added to each
    count. ``n_known`` counts the tokens seen in training. A null text is empty. A model that was
    trained on no documents expects nothing but unknown tokens, so all its scores are 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, sizes = tokens(batch.column(1).to_pylist())
            if model.parts:
                words = numbered(model.path, model.parts, words)
                logs, n = _judged(model, befores(words, sizes, model.order), words)
            else:
                logs, n = np.zeros((2, len(words)))
            base = np.log10((n + 0.1) / (model.total + 0.1 * (model.distinct + 1)))
            starts = np.cumsum(sizes) - sizes
            known, base, logs = (np.add.reduceat(x, starts) for x in ((n > 0).astype(int), base, logs))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (sizes, known, base, logs))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability by a model that learnt from all but the held-out tenth."""
    docs = tables.read(spark, folder, "documents")
    apart = held_out(F.col("doc_id"), of=10, part=0)
    model = train(docs.filter(~apart), scratch_path(spark, "language-model"))
    return score(docs, model).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
