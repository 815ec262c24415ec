import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cosmoseg.operators import products as prod
from cosmoseg.plans import catalog
from cosmoseg.sources import pages
from cosmoseg.sources.inputs import read_table
from cosmoseg.sources.store import TableStore
from tests import html_tree as ref
from tests.conftest import data_dir


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def _cards(spark, folder):
    table = read_table(spark, data_dir(folder), "listing_pages")
    out = []
    for r in table.toLocalIterator():
        out += ref.listing_cards(r.fetch_id, r.page_no, r.fetched_at, r.status, r.html)
    return pd.DataFrame(out, columns=["fetch_id", "page_no", "item_pos", "pdt_id", "product_name",
                                      "brand_name", "price", "review_num", "fetched_at"])


def test_ingest_appends_each_page_once(spark, store):
    path = data_dir("sf0.01")
    first = catalog.ingest_listings(spark, path, store).count()
    catalog.ingest_listings(spark, path, store)
    assert store.scan_table("products").count() == first
    rows = catalog.ingest_reviews(spark, path, store).count()
    catalog.ingest_reviews(spark, path, store)
    assert store.scan_table("review_detail").count() == rows
    report = catalog.ingest_catalog(spark, path, store)
    sums = {r.kind: r.s for r in report.groupBy("kind").agg(F.sum("rows").alias("s")).collect()}
    assert sums == {"listing": first, "product": rows}
    assert store.scan_table("products").count() == first
    listing = read_table(spark, path, "listing_pages").count()
    product = read_table(spark, path, "product_pages").count()
    assert report.count() == listing + product


def test_quarantine_has_no_ingested_rows(spark):
    path = data_dir("odd")
    bad = {r.fetch_id for r in catalog.quarantine_review_pages(spark, path).collect()}
    rows = {r.fetch_id for r in pages.review_rows(catalog.parsed_reviews(spark, path))
            .select("fetch_id").distinct().collect()}
    assert bad and not bad & rows


@pytest.mark.parametrize("offset", [0, 7])
def test_crawl_order_matches_sorted_cards(spark, offset):
    cards = _cards(spark, "odd").sort_values(["fetched_at", "fetch_id", "item_pos"])
    got = catalog.crawl_order_ids(spark, data_dir("odd"), offset).orderBy("seq").collect()
    expected = list(cards[["pdt_id", "fetch_id", "item_pos"]].itertuples(index=False))[offset:]
    assert [r.seq for r in got] == list(range(offset, offset + len(expected)))
    assert [(r.pdt_id, r.fetch_id, r.item_pos) for r in got] == [tuple(x) for x in expected]


def test_listing_exposure_counts(spark):
    cards = _cards(spark, "odd")
    got = {r.pdt_id: r for r in catalog.listing_exposure(spark, data_dir("odd")).collect()}
    assert abs(sum(r.share for r in got.values()) - 1) < 1e-9
    for pid, grp in cards.groupby("pdt_id"):
        r = got[pid]
        assert r.cards == len(grp)
        assert r.pages == grp.fetch_id.nunique()
        first = grp[grp.page_no == 1]
        assert r.first_page_cards == len(first)
        assert r.best_position == (first.item_pos.min() if len(first) else None)


def test_resume_lists_unfinished_products(spark):
    path = data_dir("odd")
    cards = _cards(spark, "odd")
    fetched = read_table(spark, path, "product_pages").toPandas()
    done = set()
    for r in fetched.itertuples():
        ok = r.status == 404 or (r.status == 200 and r.html is not None and "</html>" in r.html)
        tail = r.url[len(catalog.PRODUCT_BASE):] if r.url.startswith(catalog.PRODUCT_BASE) else ""
        if ok and tail.strip().isdigit():
            done.add(int(tail))
    want = {pid: grp.fetched_at.min() for pid, grp in cards.groupby("pdt_id")
            if int(pid) not in done}
    got = {r.pdt_id: r.first_seen for r in catalog.resume_review_crawl(spark, path).collect()}
    assert set(got) == set(want)
    for pid, ts in want.items():
        assert pd.Timestamp(got[pid]) == pd.Timestamp(ts).tz_localize(None) \
            if pd.Timestamp(ts).tzinfo else pd.Timestamp(got[pid]) == pd.Timestamp(ts)


def test_scan_listing_pages_counts(spark):
    path = data_dir("odd")
    fetched = read_table(spark, path, "listing_pages").toPandas()
    got = catalog.scan_listing_pages(spark, path).collect()
    for r in got:
        same = fetched[fetched.url == r.url]
        assert r.fetches == len(same)
        ok = same[(same.status == 200) & same.html.fillna("").str.contains("</html>")]
        assert r.usable == len(ok)
        assert r.missing == (len(ok) == 0)
    cats = fetched.url.str.split("?").str[0]
    assert len(got) == sum(fetched[cats == c].page_no.max() for c in cats.unique())


def test_upsert_products_keeps_latest_row(spark):
    path = data_dir("odd")
    merged = {r.pdt_id: r for r in catalog.upsert_products(spark, path).collect()}
    stored = read_table(spark, path, "products").toPandas()
    cards = _cards(spark, "odd").rename(columns={"fetched_at": "crawled_at"})
    rows = pd.concat([stored, cards[stored.columns]])
    assert set(merged) == set(rows.pdt_id)
    for pid, grp in rows.groupby("pdt_id"):
        assert pd.Timestamp(merged[pid].crawled_at) == pd.Timestamp(
            grp.crawled_at.max()).tz_localize(None) if pd.Timestamp(
            grp.crawled_at.max()).tzinfo else True


def test_catalog_changes(spark):
    """Made-up rows: (id, price, day) on the stored side and on the cards."""
    def rows(time, *items):
        return spark.createDataFrame(
            [(i, "name", None, price, 1, datetime.datetime(2024, 1, day)) for i, price, day in items],
            f"pdt_id string, product_name string, brand_name string, price int, review_num int, {time} timestamp")

    stored = rows("crawled_at", ("same", 5, 2), ("same", 9, 1), ("gone", None, 1), ("dearer", 5, 1),
                  ("dearer", 5, 1), ("unpriced", 5, 4), ("never priced", None, 1))
    cards = rows("fetched_at", ("same", 5, 3), ("fresh", 7, 3), ("dearer", 6, 3), ("dearer", 5, 2),
                 ("unpriced", None, 3), ("never priced", None, 3))
    found = {tuple(r)[:4] + (r.last_seen.day,) for r in prod.catalog_changes(stored, cards).collect()}
    assert found == {("gone", "missing", None, None, 1), ("fresh", "new", None, 7, 3),
                     ("dearer", "repriced", 5, 6, 3), ("unpriced", "repriced", 5, None, 4)}
    missing = prod.catalog_changes(stored, cards.limit(0)).collect()
    assert len(missing) == 5 and {r.change for r in missing} == {"missing"}


def test_snapshots_keep_one_time_per_product(spark):
    snaps = catalog.upsert_review_snapshots(spark, data_dir("odd"))
    per = snaps.groupBy("pdt_id").agg(F.countDistinct("crawled_at").alias("n"))
    assert per.filter(F.col("n") != 1).count() == 0
    stored = read_table(spark, data_dir("odd"), "review_detail")
    latest = stored.groupBy("pdt_id").agg(F.max("crawled_at").alias("m"))
    joined = snaps.select("pdt_id", "crawled_at").distinct().join(latest, "pdt_id")
    assert joined.filter(F.col("crawled_at") < F.col("m")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["scan_listing_pages", "scan_product_pages"])
def test_scans_match_sql(spark, name, folder):
    from tests.conftest import assert_same_rows, duck

    path = data_dir(folder)
    expected = duck(path).execute(getattr(catalog, name.upper() + "_SQL")).df()
    assert_same_rows(getattr(catalog, name)(spark, path), expected)


def test_scan_starts_beyond_the_last_page(spark):
    folder = data_dir("sf0.01")
    assert catalog.scan_listing_pages(spark, folder, first=10_000).count() == 0
