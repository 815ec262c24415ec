"""The library's own tables: typed Parquet folders under one store root.

Appended tables are one folder of files; replaced (derived) tables keep one folder per
version and are read at their newest complete version. Appends never de-duplicate rows by
value (reruns of a crawl may store a card twice), but the ingest jobs pass ``skip_done_on``
so a page already stored is never appended again. Streams add a folder for each of their
batches beside the appended files, ``<table>_batches/batch_id=<n>``.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cosmoseg.session import store_dir

#: The page fetch that a row stems from; a stream and a batch job may both store the same one.
FETCH = "fetch_id"


class TableStore:
    """Named tables in a folder shared by the cluster (``spark.cosmoseg.store.dir``)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_dir(spark)).rstrip("/")

    def of_input(self, data_dir: str) -> TableStore:
        """A store of its own for what is gathered from one input folder."""
        name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
        return TableStore(self.spark, f"{self.root}/inputs/{name}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        path, fs = self._fs(self.path(name) + "/_SUCCESS")
        return bool(fs.exists(path)) or self.latest_version(name) is not None

    def latest_version(self, name: str) -> str | None:
        """Folder of the newest complete version of a replaced table, if any."""
        path, fs = self._fs(self.path(name))
        if not fs.exists(path):
            return None
        done = []
        for status in fs.listStatus(path):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v="):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")
                if fs.exists(marker):
                    done.append(child.getName())
        return f"{self.path(name)}/{max(done)}" if done else None

    def ensure_table(self, name: str, schema: T.StructType) -> None:
        """Creates an empty typed table when it does not exist yet."""
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(name))

    def scan_table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """All rows of an appended table, or the newest version of a replaced one.

        What streams added is included, but for fetches that batch jobs appended as well.
        """
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        version = self.latest_version(name)
        rows, streamed = reader.parquet(version or self.path(name)), self.scan_batches(name)
        if version or streamed is None:
            return rows
        if FETCH in rows.columns:
            streamed = streamed.join(rows.select(FETCH).distinct(), FETCH, "left_anti")
        return rows.unionByName(streamed.select(*rows.columns))

    def scan_batches(self, name: str) -> DataFrame | None:
        """What streams added to ``name``, with the ``batch_id`` of each row."""
        path, fs = self._fs(self.path(f"{name}_batches"))
        return self.spark.read.parquet(str(path)) if fs.exists(path) else None

    def write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Adds one batch of a stream to ``name``, whole and once, reading nothing stored before.

        The rows are written aside and the folder is renamed when it is complete, so a batch that
        is there is done, and a replay after a stop leaves it alone. The store must lie in a file
        system that renames folders in one step.
        """
        place, fs = self._fs(self.path(f"{name}_batches/batch_id={batch_id}"))
        if fs.exists(place):
            return
        aside = self.path(f"_unfinished/{name}-{batch_id}-{uuid.uuid4().hex}")
        df.write.parquet(aside)
        fs.mkdirs(place.getParent())
        if not fs.rename(self._fs(aside)[0], place):
            raise OSError(f"{aside} could not be renamed to {place}")

    def append_rows(self, df: DataFrame, name: str, schema: T.StructType | None = None,
                    skip_done_on: str | None = None) -> None:
        """Appends rows; with ``skip_done_on`` rows whose key is already stored are left out.

        The key is the fetch that produced the rows, so rerunning an ingest after a stop
        appends each page once. One Spark job commits the files, so a failed append leaves
        nothing behind.
        """
        schema = schema or df.schema
        self.ensure_table(name, schema)
        out = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        if skip_done_on:
            done = self.scan_table(name, schema).select(skip_done_on).distinct()
            out = out.join(done, skip_done_on, "left_anti")
        out.write.mode("append").parquet(self.path(name))

    def new_version(self, name: str) -> str:
        """The folder for the next version of ``name``, which counts once it is complete."""
        return f"{self.path(name)}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def complete(self, version: str) -> None:
        """Marks a version that consists of several tables as complete."""
        marker, fs = self._fs(f"{version}/_SUCCESS")
        fs.create(marker).close()

    def replace_table(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` as the new version of a derived table and returns that version.

        Each replacement is a new folder ``v=<time>-<id>``; readers take the newest complete
        one, so a reader never sees a half-written table and nothing is deleted.
        """
        path = self.new_version(name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
