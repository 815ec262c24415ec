"""Connected components of links that may be many more than one machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosmoseg.llm import tables


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node of ``links`` (a, b).

    Each round ties all larger neighbours of a node to its smallest one, then the smaller ones,
    until nothing changes; a chain of n links takes about log n rounds. The number of links never
    grows, and each round is written to the shared folder.
    """
    pairs = tables.stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a != b").distinct(), "links")

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()

    before = state(pairs)
    while before[0]:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                               F.col("low").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        pairs = tables.stored(
            larger.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                    .alias("x")).select("x.*").filter("a != b").distinct(), "links")
        after = state(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
