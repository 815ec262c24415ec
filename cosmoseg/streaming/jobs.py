"""Streaming ingest of stored pages, review snapshots and recommendations.

* Listing and product pages are parsed per micro-batch with the same expressions as the
  batch ingest. Each batch becomes one partition of the tables it adds to, written whole and
  once, so its cost doesn't grow with what is stored and a restart repeats nothing.
* Snapshots and recommendations keep, per product or shopper, the best row seen so far in
  Spark's streaming aggregation state (``max_by`` in update mode), so an older fetch or
  submission that arrives late never replaces a newer one. The state lies in RocksDB on the
  executors' disks, not in their memory. Each batch's changed keys are one partition of a
  change log; the current table is the latest change per key. After each run the current
  state is written as a new compacted version, so later reads only scan the batches since.

A stream's progress lies in the store beside its tables: to start over, take a new store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cosmoseg.operators import profiles as prof
from cosmoseg.plans import catalog
from cosmoseg.sources import pages, schemas
from cosmoseg.sources.inputs import stream_table
from cosmoseg.sources.store import TableStore

PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CARDS = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("item_pos", T.IntegerType()), T.StructField("pdt_id", T.StringType()),
    T.StructField("product_name", T.StringType()), T.StructField("brand_name", T.StringType()),
    T.StructField("price", T.IntegerType()), T.StructField("review_num", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType())])
REVIEW_ROWS = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("pdt_id", T.StringType()),
    T.StructField("review_detailquestion", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("response_percent", T.DoubleType()),
    T.StructField("response_pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType())])


def _run(stream: DataFrame, store: TableStore, name: str,
         handler: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Runs the stream until all available input is processed (then stops).

    Each batch opens and commits every partition of the state, so there are no more than cores.
    """
    conf = store.spark.conf
    before = {name: conf.get(name) for name in (STATE_STORE, PARTITIONS)}
    conf.set(STATE_STORE, ROCKSDB)
    conf.set(PARTITIONS, str(min(int(before[PARTITIONS]), store.spark.sparkContext.defaultParallelism)))
    try:
        query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
                 .option("checkpointLocation", store.path(f"_streams/{name}"))
                 .trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            conf.set(name, value)
    query.awaitTermination()


def _current(store: TableStore, table: str, key: str) -> DataFrame:
    """Latest change per key: the newest compacted state plus the batches logged after it
    (older batch partitions are pruned by ``batch_id``)."""
    log = store.scan_batches(table)
    cols = [c for c in log.columns if c not in (key, "batch_id")]
    compacted = store.latest_version(f"{table}_compacted")
    if compacted is not None:
        base = store.spark.read.parquet(compacted)
        upto = base.agg(F.max("batch_id")).first()[0]
        upto = -1 if upto is None else upto
        log = base.select(key, *cols, "batch_id").unionByName(
            log.filter(F.col("batch_id") > upto).select(key, *cols, "batch_id"))
    best = log.groupBy(key).agg(
        F.max_by(F.struct(*cols, "batch_id"), F.struct("batch_id", *cols)).alias("r"))
    return best.select(key, *[F.col(f"r.{c}").alias(c) for c in cols + ["batch_id"]])


def _compact(store: TableStore, table: str, key: str) -> DataFrame:
    """Writes the current state as a new version of ``<table>_compacted`` (each row keeps
    the batch it came from) and returns it without the batch column."""
    current = store.replace_table(_current(store, table, key), f"{table}_compacted")
    return current.drop("batch_id")


def _add(store: TableStore, rows: DataFrame, name: str, schema: T.StructType, batch_id: int) -> None:
    store.write_batch(rows.select(*[F.col(f.name).cast(f.dataType) for f in schema]), name, batch_id)


def stream_listing_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                          max_files_per_trigger: int | None = 1) -> DataFrame:
    """Parses listing pages as they arrive; appends their cards to products."""
    store = store or TableStore(spark).of_input(data_dir)
    store.ensure_table("stream_listing_cards", CARDS)
    store.ensure_table("products", schemas.STORED_PRODUCTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = pages.parse_listing_pages(batch).cache()
        cards = pages.cards_of(parsed)
        _add(store, cards, "stream_listing_cards", CARDS, batch_id)
        _add(store, catalog.as_products(cards), "products", schemas.STORED_PRODUCTS, batch_id)
        parsed.unpersist()

    _run(stream_table(spark, data_dir, "listing_pages", max_files_per_trigger), store,
         "stream_listing_ingest", handle)
    return store.scan_table("stream_listing_cards", CARDS)


def stream_review_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                         max_files_per_trigger: int | None = 1) -> DataFrame:
    """Parses product pages as they arrive; appends answers and quarantines rejected pages."""
    store = store or TableStore(spark).of_input(data_dir)
    store.ensure_table("stream_review_rows", REVIEW_ROWS)
    store.ensure_table("review_detail", schemas.STORED_REVIEWS)
    store.ensure_table("quarantine_review_pages", schemas.PAGE_REPORT)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = pages.review_pages(batch).cache()
        rows = pages.review_rows(parsed)
        _add(store, rows, "stream_review_rows", REVIEW_ROWS, batch_id)
        _add(store, catalog.as_reviews(rows), "review_detail", schemas.STORED_REVIEWS, batch_id)
        _add(store, parsed.filter(F.col("outcome") == "rejected"), "quarantine_review_pages",
             schemas.PAGE_REPORT, batch_id)
        parsed.unpersist()

    _run(stream_table(spark, data_dir, "product_pages", max_files_per_trigger), store,
         "stream_review_ingest", handle)
    return store.scan_table("stream_review_rows", REVIEW_ROWS)


def stream_review_snapshots(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                            max_files_per_trigger: int | None = 1) -> DataFrame:
    """Keeps each product's latest usable page with answers, whatever order fetches arrive in.

    The state holds, per product, the answers of its best page by (fetched_at, fetch_id).
    """
    store = store or TableStore(spark).of_input(data_dir)
    parsed = pages.review_pages(stream_table(spark, data_dir, "product_pages",
                                             max_files_per_trigger))
    answers = F.transform(F.col("answers"), lambda a, i: F.struct(
        a["q"].alias("review_detailquestion"), a["s"].alias("response"),
        a["percent"].cast("double").alias("response_percent"),
        i.cast("int").alias("response_pos")))
    snaps = parsed.filter(F.col("outcome") == "ok").select(
        pages.last_path_segment(F.col("url")).alias("pdt_id"), "fetched_at", "fetch_id",
        answers.alias("answers"))
    best = snaps.groupBy("pdt_id").agg(F.max_by(
        F.struct("fetched_at", "answers"), F.struct("fetched_at", "fetch_id")).alias("b"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch.select("pdt_id", F.col("b.fetched_at").alias("crawled_at"),
                                       F.col("b.answers").alias("answers")),
                          "review_snapshot_changes", batch_id)

    _run(best, store, "stream_review_snapshots", handle, output_mode="update")
    current = _compact(store, "review_snapshot_changes", "pdt_id")
    rows = current.select("pdt_id", "crawled_at", F.explode("answers").alias("a"))
    return rows.select("pdt_id", "a.review_detailquestion", "a.response", "a.response_percent",
                       "a.response_pos", "crawled_at")


def stream_recommendations(spark: SparkSession, data_dir: str, seed: int = 1, n_init: int = 10,
                           store: TableStore | None = None,
                           max_files_per_trigger: int | None = 1) -> DataFrame:
    """Recommends a product for survey answers as they arrive, with a fixed trained model.

    Segments and model are built at the first start and saved, so a restart goes on with them
    even if the products have changed. The stream keeps each shopper's
    latest valid submission in state and each batch scores only the shoppers it changed.
    """
    from cosmoseg.plans import models as plans

    store = store or TableStore(spark).of_input(data_dir)
    if store.latest_version("recommender") is None:
        plans.train_version(spark, data_dir, store, n_init)
    recommender = plans.latest_recommender(spark, store)
    valid, _ = prof.split_profiles(stream_table(spark, data_dir, "profiles",
                                                max_files_per_trigger))
    # Planning the model takes longer than applying it to a batch, so it is part of the stream.
    predicted = recommender.predict(prof.encode_profiles(prof.latest_valid(valid), "answered_at"), "answered_at")
    draw = recommender.drawing(store.path(f"_staging/numbered/{uuid.uuid4().hex}"), seed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The changed shoppers are written once per batch and read back, so the draws below
        # plan against a plain table instead of the micro-batch.
        staged = store.path(f"_staging/recommendations/batch_id={batch_id}/{uuid.uuid4().hex}")
        batch.write.parquet(staged)
        changes = draw(spark.read.schema(batch.schema).parquet(staged))
        store.write_batch(changes.select("user_id", "answered_at", "cluster", "pdt_id"),
                          "recommendation_changes", batch_id)

    _run(predicted, store, "stream_recommendations", handle, output_mode="update")
    return _compact(store, "recommendation_changes", "user_id").select(
        "user_id", "answered_at", "cluster", "pdt_id")
