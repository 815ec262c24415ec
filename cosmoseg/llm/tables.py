"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoseg.session import scratch_path

#: The folders that ``stored`` has written since ``only_result`` was called, if it was.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read from there.

    Later uses neither repeat the work nor depend on executors that may be lost meanwhile.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    if _written.get() is not None:
        _written.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_result(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """What ``build`` returns, stored; the tables that were stored on the way are then deleted.

    Nothing else may still read those. They stay where an error ends the work.
    """
    before = _written.set([])
    try:
        result = stored(build(), label)
        *on_the_way, _ = _written.get()
    finally:
        _written.reset(before)
    context = result.sparkSession.sparkContext
    for folder in on_the_way:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return result


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once a row, however often the body uses it.

    Inside higher-order functions Spark would otherwise repeat the expression per element.
    """
    return F.element_at(F.transform(F.array(value), lambda x: body(x)), 1)


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z alone; other letters stay as they are."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column, between: str = r"[\x20\x09-\x0D]+") -> Column:
    """The non-empty pieces of ``text`` between runs of ``between``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")
