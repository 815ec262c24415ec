"""Seeded, exact sampling: stratified train/test split and uniform draws per segment.

Both rank rows by a seeded hash inside a group. The rank is computed in two levels so no
task holds a whole group: rows fall in hash buckets (the leading hash bits, so bucket order
is hash order), each bucket is ranked in parallel, and a small table of bucket sizes (at
most groups x 4096 rows, broadcast) gives the offset of every bucket.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HASH_BITS = 60
ROWS_PER_BUCKET = 200_000
MAX_BUCKET_BITS = 12


def seeded_hash(seed: int, col: str | Column) -> Column:
    """A 60-bit integer from md5 of 'seed:value'; the same in any engine with md5."""
    c = F.col(col) if isinstance(col, str) else col
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), c.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def hashed_rank(df: DataFrame, group: str, h: str, tie: str, out: str = "rank",
                rows: int | None = None) -> DataFrame:
    """Adds ``out``: the 0-based rank of each row in its group ordered by (h, tie)."""
    n = rows if rows is not None else df.count()
    bits = max(0, min(MAX_BUCKET_BITS, math.ceil(math.log2(max(1, n) / ROWS_PER_BUCKET))))
    bucket = F.shiftright(F.col(h), HASH_BITS - bits) if bits else F.lit(0).cast("bigint")
    ranked = df.withColumn("__b", bucket)
    sizes = ranked.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "__b", F.coalesce(F.sum("__n").over(before), F.lit(0))
                          .alias("__start"))
    within = Window.partitionBy(group, "__b").orderBy(h, tie)
    return (ranked.join(F.broadcast(starts), [group, "__b"])
            .withColumn(out, (F.col("__start") + F.row_number().over(within) - 1).cast("bigint"))
            .drop("__b", "__start"))


def test_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per label: ceil(test_size x N) in all, floor(test_size x n) per label
    first, the rest one each to the largest fractional parts (ties to the smaller label)."""
    frac = Fraction(str(test_size))
    total = sum(counts.values())
    want = math.ceil(frac * total)
    quota = {k: math.floor(frac * n) for k, n in counts.items()}
    rest = want - sum(quota.values())
    order = sorted(counts, key=lambda k: (-(frac * counts[k] - quota[k]), k))
    for k in order[:max(0, rest)]:
        quota[k] += 1
    return quota


def stratified_split(df: DataFrame, label: str = "label", test_size: float = 0.2,
                     seed: int = 1, key: str = "pdt_id") -> DataFrame:
    """Adds ``role`` ('train' or 'test'); each label keeps its share of the test set.

    Within a label the rows with the smallest seeded hash of ``key`` are the test rows, so
    the roles depend only on the seed and the rows, not on order or partitioning.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    quota = test_quotas(counts, test_size)
    q = F.create_map(*[x for k, v in quota.items() for x in (F.lit(k), F.lit(v))])
    hashed = df.withColumn("__h", seeded_hash(seed, key))
    ranked = hashed_rank(hashed, label, "__h", key, "__r", rows=sum(counts.values()))
    role = F.when(F.col("__r") < q[F.col(label)], F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("role", role).drop("__h", "__r")


def random_pick(requests: DataFrame, members: DataFrame, seed: int = 1,
                group: str = "cluster", user: str = "user_id", item: str = "pdt_id") -> DataFrame:
    """One member drawn uniformly from each request's group, seeded per request.

    Members are numbered 0..size-1 within their group (by seeded hash); a request draws
    the number hash(seed, user) mod size and joins on (group, number), an equi-join with
    unique keys on the member side. Requests whose group has no members get no row.
    """
    return draw_numbered(requests, number_members(members, seed, group, item),
                         group_sizes(members, group), seed, group, user)


def number_members(members: DataFrame, seed: int = 1, group: str = "cluster",
                   item: str = "pdt_id") -> DataFrame:
    """(group, __i, item): the members numbered 0..size-1 within their group by seeded hash."""
    return hashed_rank(members.select(group, item).withColumn("__h", seeded_hash(seed, item)),
                       group, "__h", item, "__i").select(group, "__i", item)


def group_sizes(members: DataFrame, group: str = "cluster") -> DataFrame:
    return members.groupBy(group).agg(F.count(F.lit(1)).alias("__size"))


def draw_numbered(requests: DataFrame, numbered: DataFrame, sizes: DataFrame, seed: int = 1,
                  group: str = "cluster", user: str = "user_id") -> DataFrame:
    """``random_pick`` from members that ``number_members`` and ``group_sizes`` have prepared."""
    draws = (requests.join(sizes, group)
             .withColumn("__i", F.pmod(seeded_hash(seed, user), F.col("__size"))))
    return draws.join(numbered, [group, "__i"]).drop("__i", "__size")


def spread_picks(requests: DataFrame, members: DataFrame, slots: int, seed: int = 1,
                 group: str = "cluster", user: str = "user_id",
                 item: str = "pdt_id") -> DataFrame:
    """Up to ``slots`` distinct members of each request's group, one row per slot.

    Members are numbered 0..size-1 by seeded hash; a request starts at
    hash(seed, user) mod size and takes the next numbers, wrapping around. Every member
    is equally likely in every slot, so exposure spreads evenly over a group.
    """
    numbered = hashed_rank(members.select(group, item).withColumn("__h", seeded_hash(seed, item)),
                           group, "__h", item, "__i")
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("__size"))
    start = requests.join(sizes, group).withColumn(
        "__s", F.pmod(seeded_hash(seed, user), F.col("__size")))
    take = F.sequence(F.lit(0), F.least(F.lit(slots), F.col("__size")) - 1)
    wanted = start.select(*requests.columns, "__s", "__size",
                          F.explode(take).alias("slot"))
    wanted = wanted.withColumn("__i", F.pmod(F.col("__s") + F.col("slot"), F.col("__size")))
    return (wanted.join(numbered.select(group, "__i", item), [group, "__i"])
            .drop("__i", "__s", "__size"))
