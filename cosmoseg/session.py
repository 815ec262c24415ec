"""Session helpers: a configured SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import AtomicType

STORE_CONF = "spark.cosmoseg.store.dir"


def build_session(master: str | None = None, app_name: str = "cosmoseg",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC timestamps."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    The session setting wins; a folder already set on the context is used next. Only when
    neither exists, in a session on one machine, is a folder under the warehouse chosen and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_dir(spark: SparkSession) -> str:
    """Root folder of the tables this library owns (products, features, segments, ...).

    Set ``spark.cosmoseg.store.dir`` to place them; by default they live under the warehouse.
    """
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cosmoseg"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


ROWS_PER_PARTITION = 100_000
#: Inputs of a few thousand rows are spread over up to so many partitions.
SMALL_PARTITIONS, SMALL_ROWS = 16, 1_000


def right_sized(df, rows_per_partition: int = ROWS_PER_PARTITION):
    """``df`` cached in partitions whose number, rows and order follow from its rows alone.

    Learners draw samples and add up numbers partition by partition, so a fit with a fixed
    seed repeats its result on any cluster and for any order of the input. Iterative fits run
    a job per step, hence few partitions for a small input.
    """
    n = df.count()
    parts = max(1, -(-n // rows_per_partition), min(SMALL_PARTITIONS, n // SMALL_ROWS))
    keys = [f.name for f in df.schema.fields if isinstance(f.dataType, AtomicType)]
    out = df.repartition(parts, *keys).sortWithinPartitions(*keys).cache()
    out.count()
    return out
