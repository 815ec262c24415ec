import pytest

from cosmoseg.plans import catalog
from cosmoseg.sources.inputs import RAW_TABLES, read_table
from cosmoseg.sources.store import TableStore
from cosmoseg.streaming import jobs
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def several_files(spark, tmp_path_factory):
    """The odd tables with the pages in several files, oldest fetches last, so each is a batch."""
    folder = str(tmp_path_factory.mktemp("files"))
    for name in RAW_TABLES:
        rows = read_table(spark, data_dir("odd"), name)
        if name.endswith("_pages"):
            rows = rows.repartitionByRange(4, rows["fetched_at"].desc())
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_stop_between_two_tables_of_a_batch_loses_and_repeats_nothing(
        spark, tmp_path, several_files, monkeypatch):
    store, write, stops = TableStore(spark, str(tmp_path / "s")), TableStore.write_batch, iter([True])

    def stops_once(self, df, name, batch_id):
        if (name, batch_id) == ("products", 2) and next(stops, False):
            raise RuntimeError("stopped")
        write(self, df, name, batch_id)

    monkeypatch.setattr(TableStore, "write_batch", stops_once)
    with pytest.raises(Exception, match="stopped"):
        jobs.stream_listing_ingest(spark, several_files, store)
    assert store.scan_batches("stream_listing_cards").select("batch_id").distinct().count() == 3
    assert store.scan_batches("products").select("batch_id").distinct().count() == 2

    streamed = jobs.stream_listing_ingest(spark, several_files, store)
    other = TableStore(spark, str(tmp_path / "b"))
    assert_same_rows(streamed, catalog.ingest_listings(spark, several_files, other).toPandas())
    assert_same_rows(store.scan_table("products"), other.scan_table("products").toPandas())


def test_several_batches_of_late_reviews_equal_the_batch_jobs(spark, tmp_path, several_files):
    store, other = TableStore(spark, str(tmp_path / "s")), TableStore(spark, str(tmp_path / "b"))
    rows = catalog.ingest_reviews(spark, several_files, other).toPandas()
    assert_same_rows(jobs.stream_review_ingest(spark, several_files, store), rows)
    for name in ("review_detail", "quarantine_review_pages"):
        assert_same_rows(store.scan_table(name), other.scan_table(name).toPandas())

    snapshots = jobs.stream_review_snapshots(spark, several_files, store)
    empty = spark.createDataFrame([], catalog.schemas.REVIEW_DETAIL)
    parsed = catalog.pages.review_rows(catalog.parsed_reviews(spark, several_files))
    assert_same_rows(snapshots, catalog.latest_snapshots(empty, parsed).toPandas())


def test_pages_stored_by_a_stream_and_by_a_batch_job_count_once(spark, tmp_path):
    store, path = TableStore(spark, str(tmp_path / "s")), data_dir("odd")
    n = catalog.ingest_listings(spark, path, store).count()
    jobs.stream_listing_ingest(spark, path, store)
    catalog.ingest_listings(spark, path, store)
    assert store.scan_table("products").count() == n


def test_stream_ingest_equals_batch_ingest_and_survives_restart(spark, tmp_path):
    path = data_dir("odd")
    store = TableStore(spark, str(tmp_path / "store"))
    batch = catalog.ingest_listings(spark, path, TableStore(spark, str(tmp_path / "b")))
    streamed = jobs.stream_listing_ingest(spark, path, store)
    assert_same_rows(streamed, batch.toPandas())
    again = jobs.stream_listing_ingest(spark, path, store)
    assert again.count() == batch.count()
    assert store.scan_table("products").count() == batch.count()

    rows = catalog.ingest_reviews(spark, path, TableStore(spark, str(tmp_path / "b")))
    assert_same_rows(jobs.stream_review_ingest(spark, path, store), rows.toPandas())
    bad = catalog.quarantine_review_pages(spark, path)
    assert {r.fetch_id for r in store.scan_table("quarantine_review_pages").collect()} == \
        {r.fetch_id for r in bad.collect()}


def test_stream_snapshots_equal_upsert_from_pages(spark, tmp_path):
    path = data_dir("odd")
    store = TableStore(spark, str(tmp_path / "store"))
    streamed = jobs.stream_review_snapshots(spark, path, store)
    parsed = catalog.pages.review_rows(catalog.parsed_reviews(spark, path))
    empty = spark.createDataFrame([], catalog.schemas.REVIEW_DETAIL)
    expected = catalog.latest_snapshots(empty, parsed)
    assert_same_rows(streamed, expected.toPandas())


def test_stream_recommendations_match_batch_and_restart(spark, tmp_path):
    from cosmoseg.plans import models

    path = data_dir("sf0.001")
    store = TableStore(spark, str(tmp_path / "store"))
    streamed = jobs.stream_recommendations(spark, path, store=store)
    batch = models.recommend_products(spark, path, store=TableStore(spark, str(tmp_path / "b")))
    assert_same_rows(streamed.select("user_id", "cluster", "pdt_id"), batch.toPandas())
    again = jobs.stream_recommendations(spark, path, store=store)
    assert_same_rows(again, streamed.toPandas())
