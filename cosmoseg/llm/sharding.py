"""Deal a corpus into training shards that all hold the same mixture of sources."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from cosmoseg.llm import tables

SHARDS, SEED = 16, 11


def interleave(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(row, number): the rows of ``docs``, numbered from 0 in an order that mixes the sources.

    The rows of each source are shuffled by a seeded hash of their doc_id and ranked. The ranks,
    divided by the size of the source, spread every source evenly between 0 and 1, so any stretch
    of the rows sorted by that fraction holds each source in proportion. Sources start at
    different fractions, or all those with a single row would meet in one place.

    Both orders are numbered in parallel: in about the square root of the number of rows many
    buckets, each starting where the buckets before it end. So a source with most of the rows
    is spread over as many tasks as all the rest. A null source is a source of its own; equal
    rows count each, in either order.
    """
    buckets = max(1, isqrt(docs.count()))
    atomic = [f.name for f in docs.schema.fields if isinstance(f.dataType, AtomicType)]
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("kind"),
        F.xxhash64(F.lit(seed), "doc_id").alias("shuffled"),
        F.xxhash64(*atomic).alias("tie"),
    ).withColumn("bucket", F.pmod("shuffled", F.lit(buckets)))

    before = F.coalesce(F.sum("n").over(
        Window.partitionBy("kind").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = rows.groupBy("kind", "bucket").agg(F.count("*").alias("n")).select(
        "kind", "bucket", before.alias("before"), F.sum("n").over(Window.partitionBy("kind")).alias("size"))
    rank = F.row_number().over(Window.partitionBy("kind", "bucket").orderBy("shuffled", "tie"))
    start = (F.pmod(F.xxhash64(F.lit(seed), "kind"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    ranked = tables.stored(
        rows.withColumn("rank", rank).join(sizes, ["kind", "bucket"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .withColumn("fraction", (F.col("rank") - start) / F.col("size"))
        .select("row", "kind", "rank", "fraction",
                F.least(F.floor(F.col("fraction") * buckets), F.lit(buckets - 1)).alias("stretch")),
        "ranked")

    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # a row a bucket
    stretches = ranked.groupBy("stretch").agg(F.count("*").alias("n")).select(
        "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("stretch").orderBy("fraction", "kind", "rank"))
    return (ranked.withColumn("place", place).join(stretches, "stretch")
            .select("row", (F.col("before") + F.col("place") - 1).alias("number")))


def shard(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0).

    The interleaved rows are cut into stretches of equal length: the shards' row counts differ by
    one at most, and each shard has every source in proportion. Columns of these two names are
    replaced. An empty table gives an empty one.
    """
    docs = docs.drop("shard", "slot")
    n = docs.count()
    return (interleave(docs, seed)
            .withColumn("shard", F.expr(f"number * {shards} div {max(1, n)}").cast("int"))
            .withColumn("slot", F.col("number") - F.expr(f"(shard * {n}L + {shards - 1}) div {shards}"))
            .select("row.*", "shard", "slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Writes a folder ``shard=<n>`` for each shard below ``path``, its rows in ascending slots.

    Each task writes a stretch of the whole order, so a shard may have any number of files.
    """
    dealt = tables.stored(shard(docs, shards, seed), "sharded")
    (dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = tables.read(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shard(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                              F.lit(None).cast("int").alias("grown_shard"), "source")
