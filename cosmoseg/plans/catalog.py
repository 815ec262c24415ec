"""Catalogue jobs over stored page fetches: ingest, crawl bookkeeping and upserts.

Parsing is done once per job: the parsed pages are checkpointed to the shared checkpoint
folder and every output (appended rows, quarantine, report) reads that copy.
Appends are keyed by ``fetch_id``, so rerunning a job after a stop never stores a page twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoseg.functions import parse_int
from cosmoseg.operators import numbering
from cosmoseg.operators import products as prod
from cosmoseg.session import checkpoint_dir
from cosmoseg.sources import pages, schemas
from cosmoseg.sources.inputs import read_table
from cosmoseg.sources.store import TableStore

PRODUCT_BASE = "https://shop.example/Product/"

CARD_COLUMNS = ["fetch_id", "page_no", "item_pos", "pdt_id", "product_name", "brand_name",
                "price", "review_num", "fetched_at"]
REVIEW_ROW_COLUMNS = ["fetch_id", "pdt_id", "review_detailquestion", "response",
                      "response_percent", "response_pos", "fetched_at"]


def _materialise(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def parsed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_listing_pages(read_table(spark, data_dir, "listing_pages"))


def parsed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.review_pages(read_table(spark, data_dir, "product_pages"))


def as_products(cards: DataFrame) -> DataFrame:
    return cards.select("pdt_id", "product_name", "brand_name", "price", "review_num",
                        F.col("fetched_at").alias("crawled_at"), "fetch_id")


def as_reviews(rows: DataFrame) -> DataFrame:
    return rows.select("pdt_id", "review_detailquestion", "response", "response_percent",
                       "response_pos", F.col("fetched_at").alias("crawled_at"), "fetch_id")


def store_listings(store: TableStore, parsed: DataFrame) -> DataFrame:
    """Appends the cards of new fetches to ``products`` and reports unusable pages."""
    cards = pages.cards_of(parsed)
    store.append_rows(as_products(cards), "products", schemas.STORED_PRODUCTS,
                      skip_done_on="fetch_id")
    bad = parsed.filter(F.col("outcome").isin("failed", "rejected")).select(
        "fetch_id", "url", "fetched_at", "status",
        F.when(F.col("outcome") == "failed", F.lit("failed"))
        .otherwise(F.lit("incomplete")).alias("reason"))
    store.append_rows(bad, "unusable_listing_pages", schemas.PAGE_REPORT, skip_done_on="fetch_id")
    return cards


def store_reviews(store: TableStore, parsed: DataFrame) -> DataFrame:
    """Appends the answers of new fetches to ``review_detail``; quarantines rejected pages."""
    rows = pages.review_rows(parsed)
    store.append_rows(as_reviews(rows), "review_detail", schemas.STORED_REVIEWS,
                      skip_done_on="fetch_id")
    rejected = parsed.filter(F.col("outcome") == "rejected").select(
        "fetch_id", "url", "fetched_at", "status", "reason")
    store.append_rows(rejected, "quarantine_review_pages", schemas.PAGE_REPORT,
                      skip_done_on="fetch_id")
    return rows


def ingest_listings(spark: SparkSession, data_dir: str,
                    store: TableStore | None = None) -> DataFrame:
    """Parses every stored listing fetch into product cards and appends them to products."""
    parsed = _materialise(parsed_listings(spark, data_dir))
    return store_listings(store or TableStore(spark), parsed).select(*CARD_COLUMNS)


def ingest_reviews(spark: SparkSession, data_dir: str,
                   store: TableStore | None = None) -> DataFrame:
    """Parses every stored product fetch into review rows and appends them to review_detail."""
    parsed = _materialise(parsed_reviews(spark, data_dir))
    return store_reviews(store or TableStore(spark), parsed).select(*REVIEW_ROW_COLUMNS)


def quarantine_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product fetches the review ingest rejects, with the first failing check."""
    return parsed_reviews(spark, data_dir).filter(F.col("outcome") == "rejected").select(
        "fetch_id", "url", "fetched_at", "reason")


def ingest_catalog(spark: SparkSession, data_dir: str,
                   store: TableStore | None = None) -> DataFrame:
    """Ingests listing and product fetches in one job; one outcome row per stored fetch."""
    store = store or TableStore(spark)
    store.ensure_table("products", schemas.STORED_PRODUCTS)
    store.ensure_table("review_detail", schemas.STORED_REVIEWS)
    listings = _materialise(parsed_listings(spark, data_dir))
    reviews = _materialise(parsed_reviews(spark, data_dir))
    store_listings(store, listings)
    store_reviews(store, reviews)

    def report(parsed: DataFrame, kind: str, items: str) -> DataFrame:
        rows = F.when(F.col("outcome") == "ok", F.size(items)).otherwise(F.lit(0))
        return parsed.select("fetch_id", F.lit(kind).alias("kind"), "url", "status",
                             F.when(F.col("outcome") == "rejected", F.lit("rejected"))
                             .otherwise(F.col("outcome")).alias("outcome"),
                             rows.cast("bigint").alias("rows"))

    return report(listings, "listing", "cards").unionByName(report(reviews, "product", "answers"))


def crawl_order_ids(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """Product ids in crawl order (fetch time, fetch id, card position), numbered from 0.

    ``offset`` drops the first entries, as a crawl resumed part-way does.
    """
    parsed = parsed_listings(spark, data_dir).filter(F.col("outcome") == "ok").select(
        "fetch_id", "fetched_at", "cards", F.size("cards").alias("n"))
    parsed = _materialise(parsed)
    numbered = numbering.running_total(parsed, ["fetched_at", "fetch_id"], "n", "start")
    entries = numbered.select("fetch_id", "start", F.posexplode("cards").alias("i", "c"))
    out = entries.select((F.col("start") + F.col("i")).cast("bigint").alias("seq"),
                         F.col("c.pdt_id").alias("pdt_id"), "fetch_id",
                         F.col("c.item_pos").cast("int").alias("item_pos"))
    return out.filter(F.col("seq") >= offset)


def _page_stats(fetches: DataFrame) -> DataFrame:
    ok = pages.usable(F.col("status"), F.col("html"))
    return fetches.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(ok, True)).alias("usable"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("latest_fetched_at"))


def scan_listing_pages(spark: SparkSession, data_dir: str, first: int = 1,
                       last: int | None = None) -> DataFrame:
    """Listing urls a crawl should cover, and whether a usable stored page exists for each."""
    fetches = read_table(spark, data_dir, "listing_pages")
    category = F.substring_index(F.col("url"), "?", 1)
    cats = fetches.groupBy(category.alias("category")).agg(F.max("page_no").alias("last"))
    upper = F.lit(last) if last is not None else F.col("last")
    wanted = cats.filter(upper >= first).select("category", F.explode(F.sequence(F.lit(first), upper)).alias("page_no"))
    wanted = wanted.withColumn("url", F.concat("category", F.lit("?page="),
                                               F.col("page_no").cast("string")))
    stats = _page_stats(fetches)
    out = wanted.join(stats, "url", "left")
    return out.select("url", "category", F.col("page_no").cast("int"),
                      F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
                      F.coalesce("usable", F.lit(0)).cast("bigint").alias("usable"),
                      "latest_fetched_at",
                      (F.coalesce("usable", F.lit(0)) == 0).alias("missing"))


def scan_product_pages(spark: SparkSession, data_dir: str, base: str = PRODUCT_BASE) -> DataFrame:
    """Every stored product id with its detail-page url and whether a usable page exists."""
    ids = read_table(spark, data_dir, "products").select("pdt_id").distinct()
    wanted = ids.withColumn("url", F.concat(F.lit(base), F.col("pdt_id")))
    stats = _page_stats(read_table(spark, data_dir, "product_pages"))
    out = wanted.join(stats, "url", "left")
    return out.select("pdt_id", "url",
                      F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
                      F.coalesce("usable", F.lit(0)).cast("bigint").alias("usable"),
                      "latest_fetched_at",
                      (F.coalesce("usable", F.lit(0)) == 0).alias("missing"))


def resume_review_crawl(spark: SparkSession, data_dir: str, base: str = PRODUCT_BASE) -> DataFrame:
    """Products seen on listing pages whose detail page has no finished stored fetch.

    A fetch is finished when it found no product (404) or stored a complete page. Ids
    compare as decimal integers, so leading zeros do not matter.
    """
    cards = pages.listing_cards(read_table(spark, data_dir, "listing_pages"))
    seen = cards.groupBy("pdt_id").agg(F.min("fetched_at").alias("first_seen"))
    fetched = read_table(spark, data_dir, "product_pages")
    finished = (F.col("status") == 404) | pages.usable(F.col("status"), F.col("html"))
    tail = F.substring(F.col("url"), len(base) + 1, 1 << 30)
    done = (fetched.filter(finished & F.col("url").startswith(base))
            .select(parse_int(tail).alias("__k")).filter(F.col("__k").isNotNull()).distinct())
    todo = seen.join(done, seen["pdt_id"].cast("bigint") == done["__k"], "left_anti")
    return todo.select("pdt_id", F.concat(F.lit(base), F.col("pdt_id")).alias("url"),
                       "first_seen")


def listing_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each product is shown on listing pages, and how often on first pages."""
    cards = _materialise(pages.listing_cards(read_table(spark, data_dir, "listing_pages")))
    total = cards.count()
    per_page = cards.groupBy("pdt_id", "fetch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("page_no") == 1, True)).alias("first"),
        F.min(F.when(F.col("page_no") == 1, F.col("item_pos"))).alias("best"))
    out = per_page.groupBy("pdt_id").agg(
        F.sum("n").cast("bigint").alias("cards"),
        F.sum("first").cast("bigint").alias("first_page_cards"),
        F.min("best").cast("int").alias("best_position"),
        F.count(F.lit(1)).cast("bigint").alias("pages"))
    return out.withColumn("share", F.col("cards") / F.lit(float(total) if total else 1.0))


def upsert_products(spark: SparkSession, data_dir: str,
                    store: TableStore | None = None) -> DataFrame:
    """Merges new listing cards into the stored product rows, one current row per product,
    and writes the merged table ``products_current``."""
    store = store or TableStore(spark)
    stored = read_table(spark, data_dir, "products")
    cards = pages.listing_cards(read_table(spark, data_dir, "listing_pages"))
    return store.replace_table(prod.upsert_products(stored, cards), "products_current")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the stored listing pages add, no longer show or show at another price."""
    return prod.catalog_changes(read_table(spark, data_dir, "products"),
                                pages.listing_cards(read_table(spark, data_dir, "listing_pages")))


def listed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pdt_id) of every product that a stored listing page shows."""
    cards = pages.listing_cards(read_table(spark, data_dir, "listing_pages"))
    return _materialise(cards.select("pdt_id").distinct())


def latest_snapshots(stored: DataFrame, parsed_rows: DataFrame) -> DataFrame:
    """Each product's latest review snapshot from stored rows and newly parsed rows.

    A snapshot is all rows of one product with one ``crawled_at``. At equal times a parsed
    snapshot beats a stored one, and the larger ``fetch_id`` wins between parsed ones.
    Winners are chosen on one small row per snapshot, then the rows are kept by a semi
    join on the full snapshot key, so a product with many snapshots spreads over tasks.
    """
    cols = ["pdt_id", "review_detailquestion", "response", "response_percent", "response_pos",
            "crawled_at"]
    old = stored.select(*cols, F.lit(0).alias("__src"), F.lit(None).cast("bigint").alias("__fid"))
    new = parsed_rows.select(*cols[:-1], F.col("fetched_at").alias("crawled_at"),
                             F.lit(1).alias("__src"), F.col("fetch_id").alias("__fid"))
    rows = old.unionByName(new)
    keys = ["pdt_id", "crawled_at", "__src", "__fid"]
    snaps = rows.select(*keys).distinct()
    best = snaps.groupBy("pdt_id").agg(
        F.max(F.struct("crawled_at", "__src", F.coalesce("__fid", F.lit(-1)).alias("f")))
        .alias("b"))
    winners = best.select("pdt_id", F.col("b.crawled_at").alias("crawled_at"),
                          F.col("b.__src").alias("__src"), F.col("b.f").alias("__f"))
    kept = rows.withColumn("__f", F.coalesce("__fid", F.lit(-1))).join(
        winners, ["pdt_id", "crawled_at", "__src", "__f"], "left_semi")
    return kept.select(*cols).distinct()


def upsert_review_snapshots(spark: SparkSession, data_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Keeps each product's latest review snapshot and writes ``review_snapshots``."""
    store = store or TableStore(spark)
    stored = read_table(spark, data_dir, "review_detail")
    parsed = _materialise(pages.review_rows(parsed_reviews(spark, data_dir)))
    return store.replace_table(latest_snapshots(stored, parsed), "review_snapshots")


SCAN_LISTING_PAGES_SQL = """
WITH stats AS (
  SELECT url, count(*) AS fetches,
         count(*) FILTER (WHERE status = 200 AND contains(html, '</html>')) AS usable,
         max(fetched_at) FILTER (WHERE status = 200 AND contains(html, '</html>'))
           AS latest_fetched_at
  FROM listing_pages GROUP BY url),
cats AS (SELECT split_part(url, '?', 1) AS category, max(page_no) AS last
         FROM listing_pages GROUP BY 1),
wanted AS (SELECT category, CAST(n AS INTEGER) AS page_no,
                  category || '?page=' || CAST(n AS VARCHAR) AS url
           FROM cats, range(1, last + 1) AS r(n))
SELECT w.url, w.category, w.page_no, CAST(coalesce(s.fetches, 0) AS BIGINT) AS fetches,
       CAST(coalesce(s.usable, 0) AS BIGINT) AS usable, s.latest_fetched_at,
       coalesce(s.usable, 0) = 0 AS missing
FROM wanted w LEFT JOIN stats s ON w.url = s.url"""

SCAN_PRODUCT_PAGES_SQL = """
WITH stats AS (
  SELECT url, count(*) AS fetches,
         count(*) FILTER (WHERE status = 200 AND contains(html, '</html>')) AS usable,
         max(fetched_at) FILTER (WHERE status = 200 AND contains(html, '</html>'))
           AS latest_fetched_at
  FROM product_pages GROUP BY url),
ids AS (SELECT DISTINCT pdt_id, 'https://shop.example/Product/' || pdt_id AS url FROM products)
SELECT i.pdt_id, i.url, CAST(coalesce(s.fetches, 0) AS BIGINT) AS fetches,
       CAST(coalesce(s.usable, 0) AS BIGINT) AS usable, s.latest_fetched_at,
       coalesce(s.usable, 0) = 0 AS missing
FROM ids i LEFT JOIN stats s ON i.url = s.url"""
