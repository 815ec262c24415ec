"""Exact ordinal numbers and running totals without a single-partition window.

A window with no PARTITION BY runs in one task. Here the order is cut into ranges of the
leading sort column (bounds from an approximate quantile pass), each range is numbered
in parallel, and the totals of the ranges before it (one small row per range) are added.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 4096


def _sort_key(df: DataFrame, col: str) -> Column:
    kind = df.schema[col].dataType.simpleString()
    if kind == "timestamp":
        return F.unix_micros(F.col(col)).cast("double")
    return F.col(col).cast("double")


def _range_index(key: Column, bounds: list[float]) -> Column:
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < key))


def running_total(df: DataFrame, order_cols: list[str], value: str, out: str = "offset",
                  rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all rows ordered strictly before each row.

    ``order_cols`` must give a total order. Rows with the same leading value always fall
    in the same range, so the order inside a range decides their ties. An input of fewer
    than ``rows_per_range`` rows is a single range (its window then shows as one
    partition); larger inputs get one range per ``rows_per_range`` rows, ranked in
    parallel.
    """
    n = df.count()
    ranges = max(1, min(MAX_RANGES, math.ceil(n / rows_per_range)))
    lead = order_cols[0]
    key = _sort_key(df, lead)
    bounds: list[float] = []
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        keyed = df.select(key.alias("__k"))
        bounds = sorted(set(keyed.approxQuantile("__k", probs, 0.001)))
    ranged = df.withColumn("__range", _range_index(key, bounds))
    totals = ranged.groupBy("__range").agg(F.sum(value).alias("__t")).collect()
    before, acc = {}, 0
    for r in sorted(totals, key=lambda r: r["__range"]):
        before[r["__range"]] = acc
        acc += r["__t"] or 0
    start = F.create_map(*[x for k, v in before.items() for x in (F.lit(k), F.lit(v))]) \
        if before else F.create_map()
    w = (Window.partitionBy("__range").orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, -1))
    inner = F.coalesce(F.sum(value).over(w), F.lit(0))
    return (ranged.withColumn(out, (F.coalesce(start[F.col("__range")], F.lit(0)) + inner)
                              .cast("bigint"))
            .drop("__range"))
