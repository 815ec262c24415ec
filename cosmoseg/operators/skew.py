"""Joins that split hot keys.

A key holding more than ``fraction`` of the big side's rows is hot; there are at most
1 / ``fraction`` of them, so the list of hot keys has a proven size bound and is broadcast.
A hot key gets as many sub-keys as its rows fill tasks of ``rows_per_task``. Its rows on the big
side are spread over them by a hash of the whole row (deterministic, so a retried task puts every
row in the same place), the small side's are copied once per sub-key. Cold keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000


def hot_keys(big: DataFrame, key: str, fraction: float = 0.001, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """(key, salts): keys with more than ``fraction`` of the rows, and the tasks that each fills."""
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return counts.filter(F.col("__n") > fraction * big.count()).select(
        key, F.ceil(F.col("__n") / rows_per_task).cast("int").alias("salts"))


def salted(big: DataFrame, small: DataFrame, key: str, fraction: float = 0.001,
           rows_per_task: int = ROWS_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``__salt``, which together with ``key`` says what joins with what."""
    hot = F.broadcast(hot_keys(big, key, fraction, rows_per_task).withColumnRenamed("salts", "__salts"))
    salts = F.coalesce("__salts", F.lit(1))
    big_s = big.join(hot, key, "left").withColumn("__salt", F.pmod(F.xxhash64(*big.columns), salts).cast("int"))
    small_s = small.join(hot, key, "left").withColumn("__salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return big_s.drop("__salts"), small_s.drop("__salts")


def salted_join(big: DataFrame, small: DataFrame, key: str, fraction: float = 0.001,
                rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Inner equi-join on ``key`` whose hot keys are split over as many tasks as they fill."""
    big_s, small_s = salted(big, small, key, fraction, rows_per_task)
    return small_s.join(big_s, [key, "__salt"]).drop("__salt")
