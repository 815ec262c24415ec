"""Token files: every document's ids in document order, Huffman-coded in independent blocks."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosmoseg.llm import tables, tokens
from cosmoseg.llm.huffman import Code, code_lengths
from cosmoseg.session import scratch_path

#: A block ends with the document that brings it to so many ids.
BLOCK = 1 << 18
BLOCKS = "part int, block int, before long, n long, doc_ids array<long>, lengths array<long>"


def _blocks(docs: DataFrame, tokenizer: str, end: int, spaces: bool) -> DataFrame:
    """The ids of all documents by ascending doc_id, uncoded, a row for each block.

    ``part`` and ``block`` number the blocks in that order; ``before`` counts the part's ids
    ahead of the block.
    """
    source = Path(tokenizer).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        keys, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "before": before, "n": size, "doc_ids": keys,
                "lengths": [len(t) // 4 for t in texts], "ids": b"".join(texts)}], pa.schema([
                    ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
                    ("n", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())]))

        for doc_ids, found in tokens.encoded(batches, source, spaces, end):
            for doc_id, ids in zip(doc_ids, found):
                keys.append(doc_id)
                texts.append(ids)
                size += len(ids) // 4
                if size >= BLOCK:
                    yield row()
                    block, before, keys, texts, size = block + 1, before + size, [], [], 0
        if keys:
            yield row()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return ordered.mapInArrow(run, f"{BLOCKS}, ids binary")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int,
                 spaces: bool = False) -> None:
    """Writes the ids of every text, each followed by ``end``, below ``path``.

    ``blocks`` holds one row per block: the documents in it with their lengths, the bits and
    the bits taken by every 64 ids, so that any block, and any 64 ids in it, can be decoded
    alone. ``code`` holds the code lengths, found from the counts of all ids, which fix the
    canonical code. Null texts are ``end`` alone; repeated rows are written each.
    """
    spark = docs.sparkSession
    blocks = tables.stored(_blocks(docs, tokenizer, end, spaces), "tokens")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                new = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                new[:len(total)] += total
                total = new
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = (blocks.select("ids").mapInArrow(counted, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(
        f"{path}/code")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code.of(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                bits, lanes = code.encode(np.frombuffer(row.column(6)[0].as_buffer(), "<u4"))
                yield pa.RecordBatch.from_arrays(
                    [*row.columns[:6], pa.array([bits]), pa.array([lanes])],
                    [*row.schema.names[:6], "bits", "lanes"])

    blocks.mapInArrow(coded, f"{BLOCKS}, bits binary, lanes binary").write.option(
        "compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document below ``path``, decoded block by block.

    ``start`` counts the ids of all documents before it, ``ids`` are little-endian unsigned
    32-bit integers.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").head()[0], np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n")).select(  # a row for each task
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code.of(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = code.decode(row["bits"], row["lanes"], row["n"]).astype("<u4").tobytes()
                sizes = np.array(row["lengths"], np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(ends - sizes + row["before"] + row["ahead"]), pa.array(sizes),
                     pa.array([ids[4 * (b - n):4 * b] for b, n in zip(ends, sizes)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(parts), "part")
            .select("bits", "lanes", "n", "lengths", "doc_ids", "before", "ahead")
            .mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in token files written from all documents."""
    path = scratch_path(spark, "token-files")
    write_tokens(tables.read(spark, folder, "documents"), path,
                 tokens.tokenizer_path("word_bpe_49k.json"), end=2)
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
