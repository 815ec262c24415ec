"""Counting the products that satisfy every one of a shopper's wishes, without pairing every
shopper with every product.

Products of each skin type are arranged in a k-d tree built with Spark: level by level,
every node is split at the approximate median of one dimension (scores in turn, then
price), computed by one grouped aggregation per level. Each node keeps its bounding box,
its product count and its cheapest product. Shoppers then walk the tree level by level as
equi-joins on (skin type, node): a node inside the shopper's wish box adds its count and
cheapest product at once, a node outside it is dropped, and only nodes that straddle the
box go one level down. A leaf holds as many products as a task can take at once; there the
remaining shoppers are compared with all of them by bits. So a shopper is a row in few nodes, however many
products there are.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosmoseg.session import checkpoint_dir

LEAF_ROWS = 200_000
#: Shoppers that a task compares with a leaf, about.
SHOPPERS = 200_000
#: The splits of the first levels, at most 2 ** 16 a group, are sent to every task. Below them no
#: node holds many of the rows, so rows and splits meet by partition.
SENT_LEVELS = 16


def _levels(n: int) -> int:
    return max(0, math.ceil(math.log2(max(1, n) / LEAF_ROWS)))


def build_tree(products: DataFrame, group: str, dims: list[str], price: str,
               key: str) -> tuple[DataFrame, DataFrame, int]:
    """(products with their leaf node, node summaries of every level, depth)."""
    checkpoint_dir(products.sparkSession)
    axes = dims + [price]
    depth = _levels(products.groupBy(group).count().agg(F.max("count")).first()[0] or 1)
    rows = products.select(group, key, *axes).withColumn("node", F.lit(1).cast("bigint"))
    for level in range(depth):
        axis = axes[level % len(axes)]
        splits = rows.groupBy(group, "node").agg(
            F.percentile_approx(axis, 0.5, 1000).alias("__split"))
        if level <= SENT_LEVELS:
            splits = F.broadcast(splits)
        rows = (rows.join(splits, [group, "node"])
                .withColumn("node", F.col("node") * 2
                            + (F.col(axis) > F.col("__split")).cast("bigint"))
                .drop("__split")).checkpoint()
    summaries = []
    for level in range(depth + 1):
        node = F.shiftright(F.col("node"), depth - level)
        summaries.append(rows.groupBy(group, node.alias("node")).agg(
            F.lit(level).alias("level"),
            *[F.min(c).alias(f"min_{c}") for c in axes],
            *[F.max(c).alias(f"max_{c}") for c in axes],
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct(F.col(price), F.col(key))).alias("cheapest")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return rows, out, depth


def count_at_least(scores: np.ndarray, prices: np.ndarray, wishes: np.ndarray,
                   budgets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wish, how many rows of ``scores`` reach it within the budget, and the first (or -1).

    The rows are in ascending order of price. Which of them reach a score is a row of bits, kept
    for the next shopper who wishes the same; a budget ends the row.
    """
    columns = np.ascontiguousarray(scores.T)

    @lru_cache(maxsize=1000)
    def reaching(column: int, wish: float) -> np.ndarray:
        bits = np.packbits(columns[column] >= wish, bitorder="little")
        return np.pad(bits, (0, -len(bits) % 8)).view("<u8")

    counts, first = np.zeros(len(wishes), np.int64), np.full(len(wishes), -1)
    ends = np.searchsorted(prices, budgets, "right").tolist()
    for k, (wish, end) in enumerate(zip(wishes.tolist(), ends)):
        words = -(-end // 64)
        if not words:
            continue
        met = reaching(0, wish[0])[:words].copy()
        for column in range(1, len(wish)):
            met &= reaching(column, wish[column])[:words]
        met[-1] &= np.uint64((1 << (end - 64 * (words - 1))) - 1)
        counts[k] = np.bitwise_count(met).sum(dtype=np.int64)
        if counts[k]:
            word = int((met != 0).argmax())
            first[k] = 64 * word + (int(met[word]) & -int(met[word])).bit_length() - 1
    return counts, first


def _leaf_counts(shoppers: DataFrame, leaves: DataFrame, parts: int, group: str, dims: list[str],
                 price: str, user: str, key: str) -> DataFrame:
    """(user, n, cheapest) for shoppers (with ``node``) and the products of that leaf, if any match.

    The shoppers of a leaf are dealt to ``parts`` tasks, each of which gets all its products.
    """
    def count(asked: pa.Table, offered: pa.Table) -> pa.Table:
        offered = offered.sort_by([(price, "ascending"), (key, "ascending")])

        def columns(table: pa.Table, names: list[str]) -> np.ndarray:
            return np.column_stack([table[c].to_numpy().astype(float) for c in names])

        n, first = count_at_least(columns(offered, dims), columns(offered, [price])[:, 0],
                                  columns(asked, [f"w_{c}" for c in dims]), columns(asked, ["w_budget"])[:, 0])
        met = np.flatnonzero(n)
        best = offered.take(pa.array(first[met]))
        return pa.table({user: asked[user].take(pa.array(met)), "n": n[met], price: best[price], key: best[key]})

    spread = shoppers.withColumn("part", F.pmod(F.xxhash64(user), F.lit(parts)).cast("int"))
    copies = leaves.select(group, "node", key, *dims, price).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    by = [group, "node", "part"]
    schema = (shoppers.select(user, F.lit(0).cast("bigint").alias("n")).join(leaves.select(price, key)).schema)
    return (spread.groupBy(*by).cogroup(copies.groupBy(*by)).applyInArrow(count, schema)
            .select(user, "n", F.struct(F.col(price), F.col(key)).alias("cheapest")))


def dominating_counts(shoppers: DataFrame, products: DataFrame, group: str, dims: list[str],
                      price: str, user: str, key: str) -> DataFrame:
    """Per shopper: the number of products of its group with every score at least the
    shopper's wish and price at most its budget, and the cheapest of them (ties to the
    smaller key). Shopper columns use the same names as the product columns."""
    leaves, nodes, depth = build_tree(products, group, dims, price, key)
    nodes = nodes.checkpoint()
    wish = shoppers.select(user, group, *[F.col(c).alias(f"w_{c}") for c in dims],
                           F.col(price).alias("w_budget"))

    def inside() -> Column:
        cond = F.col(f"max_{price}") <= F.col("w_budget")
        for c in dims:
            cond = cond & (F.col(f"min_{c}") >= F.col(f"w_{c}"))
        return cond

    def outside() -> Column:
        cond = F.col(f"min_{price}") > F.col("w_budget")
        for c in dims:
            cond = cond | (F.col(f"max_{c}") < F.col(f"w_{c}"))
        return cond

    frontier = wish.withColumn("node", F.lit(1).cast("bigint"))
    found = []
    for level in range(depth + 1):
        at = nodes.filter(F.col("level") == level).drop("level")
        f = frontier.join(at, [group, "node"])
        found.append(f.filter(inside()).select(user, "n", "cheapest"))
        straddle = f.filter(~inside() & ~outside()).select(user, group, "node",
                                                            *[c for c in wish.columns
                                                              if c.startswith("w_")])
        if level == depth:
            parts = 1 + shoppers.count() // SHOPPERS
            found.append(_leaf_counts(straddle, leaves, parts, group, dims, price, user, key))
        else:
            frontier = straddle.withColumn(
                "node", F.explode(F.array(F.col("node") * 2, F.col("node") * 2 + 1))
            ).checkpoint()
    hits = found[0]
    for part in found[1:]:
        hits = hits.unionByName(part)
    per_user = hits.groupBy(user).agg(F.sum("n").alias("matches"),
                                      F.min("cheapest").alias("cheapest"))
    return (shoppers.select(user).join(per_user, user, "left")
            .select(user, F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                    F.col(f"cheapest.{key}").alias(f"cheapest_{key}")))
