"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoseg.llm import tables
from cosmoseg.llm.components import components

SHINGLE, MAX_BITS, SEED = 4, 4, 42
#: The 32 segments of two bits lie in so many groups, a byte each.
GROUPS = 8
EVEN = np.uint64(0x5555555555555555)
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each 1 if it is 1 in over half of the hashes of the text's word shingles.

    A-Z are lower-cased. A text of fewer words is one shingle; one without words has 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[size - 1:]
    ones, code = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        codes = np.array([code(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])], ">u8")
        ones += np.unpackbits(codes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, code): the fingerprint of every text as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())],
                                             ["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, code long")


def bit_counts(codes: np.ndarray) -> np.ndarray:
    """The number of ones in each segment of two bits, written in that place as 00, 01 or 11."""
    even, odd = codes & EVEN, (codes >> np.uint64(1)) & EVEN
    return (even | odd) | ((even & odd) << np.uint64(1))


def manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of two points of bit counts, at most the number of bits that differ."""
    return np.bitwise_count(a ^ b)


def link_cell(codes: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that tie together all fingerprints of one cell that are linked within it.

    From each fingerprint reached, only those not reached yet are looked at, so a dense group
    costs about one look at each member and gives one link for each, not all its pairs.
    """
    links, left, points = [], codes, bit_counts(codes)
    while len(left) > 1:
        reached, left, points = [(left[0], points[0])], left[1:], points[1:]
        while reached and len(left):
            code, point = reached.pop()
            near = manhattan(points, point) <= max_bits
            near[near] = np.bitwise_count(left[near] ^ code) <= max_bits
            if near.any():
                links += [(int(code), int(x)) for x in left[near]]
                reached += zip(left[near], points[near])
                left, points = left[~near], points[~near]
    return links


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints within ``max_bits`` of each other.

    A fingerprint's bit counts by segment are a point, and the Manhattan distance of two points
    is at most the number of bits that differ. Of the eight groups of segments at most
    ``max_bits`` can then hold a difference, so near points agree in all counts of some
    ``8 - max_bits`` groups and share that cell of the grid. Within a cell the distance and then
    the bits themselves decide. A task holds the largest of its cells, 16 bytes a fingerprint.
    """
    if not 0 <= max_bits < GROUPS:
        raise ValueError(f"max_bits must be below {GROUPS}")
    masks = [sum(0xFF << (8 * g) for g in kept)
             for kept in combinations(range(GROUPS), GROUPS - max_bits)]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch.column(0).to_numpy().view(np.uint64)
            point = bit_counts(code)
            for k, mask in enumerate(masks):
                # an odd factor keeps cells of one mask apart; chance meetings of two do no harm
                cell = (point & np.uint64(mask)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.view(np.int64)), batch.column(0)], ["cell", "code"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(cell: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
            cut = np.flatnonzero(np.diff(cell)) + 1
            starts, ends = np.append(0, cut), np.append(cut, len(cell))
            found = []
            two = starts[ends - starts == 2]  # most cells shared by chance hold two
            near = two[np.bitwise_count(code[two] ^ code[two + 1]) <= max_bits]
            found += zip(code[near].tolist(), code[near + 1].tolist())
            for a, b in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                found += link_cell(code[a:b], max_bits)
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

        cell, code = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:  # sorted by cell; one that goes on in the next batch waits for it
            cell, code = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            last = np.searchsorted(cell, cell[-1]) if len(cell) else 0
            if last:
                whole = [*waiting, (cell[:last], code[:last])]
                yield links(*(np.concatenate(x) for x in zip(*whole)))
                waiting = []
            elif waiting and len(cell) and waiting[-1][0][-1] != cell[0]:
                yield links(*(np.concatenate(x) for x in zip(*waiting)))
                waiting = []
            waiting.append((cell[last:], code[last:]))
        if waiting:
            yield links(*(np.concatenate(x) for x in zip(*waiting)))

    return (codes.select("code").mapInArrow(cells, "cell long, code long")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(linked, "a long, b long"))


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, code, component_id): one row per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links between fingerprints that
    differ in at most ``max_bits`` bits. Copies share a fingerprint and count once in the search.
    Texts without words have fingerprint 0 and are linked like any other. A row without an id
    takes part in links; a group of such rows alone has no id.
    """
    each = tables.stored(fingerprints(docs, shingle), "fingerprints")
    distinct = tables.stored(each.groupBy("code").agg(F.min("doc_id").alias("low")), "codes")
    roots = components(near_links(distinct, max_bits))
    rooted = distinct.join(roots, F.col("code") == F.col("node"), "left").select(
        "code", "low", F.coalesce("root", "code").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return each.join(rooted.join(groups, "root").select("code", "component_id"), "code").select(
        "doc_id", "code", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id, in all its columns.

    Rows that share an id are one document and stay or go together; rows without one stay.
    """
    groups = group_near_duplicates(docs, shingle, max_bits)
    extra = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates that it belongs to."""
    groups = group_near_duplicates(tables.read(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
                         "component_id")
