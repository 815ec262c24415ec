"""Pack documents into training sequences of fixed capacity with little padding."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosmoseg.llm import tables, tokens

CAPACITY = 2048
#: Up to so many (task, length) counts are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
PIECES = "doc_id long, piece int, start long, length int, task int, place long, ids binary"


def cut(docs: DataFrame, tokenizer: str, end: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, task, place, ids): the documents as token pieces.

    Only documents above ``capacity`` are cut, into full pieces after a shorter first one.
    ``place`` numbers the pieces of one length within the task that cut them.
    """
    source = Path(tokenizer).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for doc_ids, texts in tokens.encoded(batches, source, True, end):
            rows = []
            for doc_id, ids in zip(doc_ids, texts):
                total = len(ids) // 4
                ends = range((total - 1) % capacity + 1, total + 1, capacity)
                start = 0
                for piece, stop in enumerate(ends):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, task, seen[length],
                                 ids[4 * start:4 * stop]))
                    seen[length] += 1
                    start = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64(),
                    pa.binary()))],
                ["doc_id", "piece", "start", "length", "task", "place", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go: a few rows for any number of pieces.

    A row says that the pieces of ``length`` from number ``first`` on go into the sequences from
    ``sequence`` on, ``per`` into each, the first of them at ``offset``.

    Pieces above a third of the capacity come first, longest first. At most two of them fit into
    a sequence, so each takes the longest partner that still fits. The smaller ones then go,
    longest first, where they leave the smallest gap, and only if none fits into new sequences.
    Equal sequences are handled together.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    used = dict.fromkeys(counts, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: runs of (first sequence, how many)
    rooms: list[int] = []
    sequences = 0

    def place(length: int, sequence: int, bins: int, per: int, offset: int, n: int) -> None:
        rows.append((length, used[length], sequence, per, offset))
        used[length] += n

    def leave(room: int, sequence: int, bins: int) -> None:
        if room and bins:
            if room not in gaps:
                gaps[room] = []
                insort(rooms, room)
            gaps[room].append((sequence, bins))

    left = {k: n for k, n in counts.items() if n}
    large = sorted(k for k in left if 3 * k > capacity)
    while large:
        a = large[-1]
        fits = [b for b in large if a + b <= capacity]
        b = fits[-1] if fits else None
        bins = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
        if a == b and not bins:  # one piece is left, and no other of its length
            b = fits[-2] if len(fits) > 1 else None
            bins = 1
        if a == b:
            place(a, sequences, bins, 2, 0, 2 * bins)
            left[a] -= 2 * bins
        else:
            place(a, sequences, bins, 1, 0, bins)
            left[a] -= bins
            if b is not None:
                place(b, sequences, bins, 1, a, bins)
                left[b] -= bins
        leave(capacity - a - (b or 0), sequences, bins)
        sequences += bins
        large = [k for k in large if left[k]]

    for length in sorted((k for k in left if 3 * k <= capacity), reverse=True):
        while n := left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                bins = -(-n // (capacity // length))
                leave(capacity, sequences, bins)
                sequences += bins
                continue
            room = rooms[at]
            sequence, bins = gaps[room].pop()
            if not gaps[room]:
                del gaps[room], rooms[at]
            per = min(room // length, n)
            filled = min(bins, n // per)
            place(length, sequence, filled, per, capacity - room, filled * per)
            left[length] -= filled * per
            leave(room - per * length, sequence, filled)
            leave(room, sequence + filled, bins - filled)
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "per", "offset"]).sort_values(
        ["length", "first"], ignore_index=True)


def pack(docs: DataFrame, tokenizer: str, end: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset): one row per piece.

    ``ids`` are the piece's token ids (little-endian unsigned 32-bit), ``start`` counts the
    document's ids before it. The pieces of a sequence follow each other without gaps from
    ``offset`` 0. A null or empty text is its end token alone; repeated rows are packed each.

    The plan needs only the number of pieces of each length, at most ``capacity`` numbers, so
    it sees all documents at any size. A piece's number among those of its length, which the
    plan maps to a sequence, is its place in its task plus the counts of the tasks before.
    """
    pieces = tables.stored(cut(docs, tokenizer, end, capacity), "pieces")
    counts = tables.stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "lengths")
    total = {r["length"]: r["n"]
             for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rows = plan(total, capacity)
    # length and number in one sorted key: no length has 2**48 pieces
    keys = (rows["length"].to_numpy(np.int64) << 48) + rows["first"].to_numpy(np.int64)
    first, sequence, per, offset = (rows[c].to_numpy(np.int64)
                                    for c in ("first", "sequence", "per", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def located(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        k = np.searchsorted(keys, (size << 48) + number, "right") - 1
        bins, slot = np.divmod(number - first[k], per[k])
        return pd.DataFrame({"sequence_id": sequence[k] + bins, "offset": offset[k] + slot * size})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0))
                           .alias("before"))
    if counts.count() <= BROADCAST_ROWS:
        before = F.broadcast(before)
    return (pieces.join(before, ["task", "length"])
            .withColumn("at", located("length", F.col("place") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "ids", "at.sequence_id", "at.offset"))


def packed_documents(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences, and its checksum."""
    docs = tables.read(spark, folder, "documents") if docs is None else docs
    packed = pack(docs, tokens.tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
