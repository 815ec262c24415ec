"""Product rows: the product-review join, prices per product and current product rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cosmoseg.operators.skew import salted_join

PRODUCT_COLUMNS = ["pdt_id", "product_name", "brand_name", "price", "review_num", "crawled_at"]


def join_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Inner equi-join of product rows and review rows on the exact ``pdt_id`` text.

    Repeated ids multiply (m product rows x n review rows). A pinned best seller makes
    the pairs skewed, so ids holding more than 0.1% of the review rows are split over 32
    tasks (``salted_join``).
    """
    p = products.select(*[F.col(c) for c in PRODUCT_COLUMNS[:-1]],
                        F.col("crawled_at").alias("product_crawled_at"))
    r = reviews.select("pdt_id", "review_detailquestion", "response", "response_percent",
                       "response_pos", F.col("crawled_at").alias("review_crawled_at"))
    joined = salted_join(r, p, "pdt_id")
    return joined.select(*PRODUCT_COLUMNS[:-1], "product_crawled_at", "review_detailquestion",
                         "response", "response_percent", "response_pos", "review_crawled_at")


def listed_prices(products: DataFrame) -> DataFrame:
    """Mean non-null listed price of every product; every stored row counts, repeats included."""
    return products.groupBy("pdt_id").agg(F.avg("price").alias("price"))


def mean_price(products: DataFrame, answered_ids: DataFrame) -> DataFrame:
    """Mean non-null listed price per product, for the ids present in ``answered_ids``.

    Every stored row counts, repeats included; this equals the mean over the joined,
    cleaned rows because every product row of an id joins the same review rows.
    """
    return listed_prices(products).join(answered_ids.select("pdt_id").distinct(), "pdt_id", "left_semi")


def latest_rows(products: DataFrame) -> DataFrame:
    """One current row per product: its latest by ``crawled_at``.

    Ties at the latest time go to the highest price (nulls lowest), then the greatest
    name, brand (nulls lowest) and review count. Nulls of the chosen row stay null.
    """
    order = F.struct("crawled_at", "price", "product_name", "brand_name", "review_num")
    row = F.struct(*PRODUCT_COLUMNS[1:])
    chosen = products.groupBy("pdt_id").agg(F.max_by(row, order).alias("r"))
    return chosen.select("pdt_id", *[F.col(f"r.{c}").alias(c) for c in PRODUCT_COLUMNS[1:]])


def upsert_products(stored: DataFrame, cards: DataFrame) -> DataFrame:
    """Merges listing cards (``crawled_at`` = ``fetched_at``) into stored product rows."""
    new = cards.select(*PRODUCT_COLUMNS[:-1], F.col("fetched_at").alias("crawled_at"))
    return latest_rows(stored.select(*PRODUCT_COLUMNS).unionByName(new))


def catalog_changes(stored: DataFrame, cards: DataFrame) -> DataFrame:
    """(pdt_id, change, old_price, new_price, last_seen): what listing cards change in the catalogue.

    Current rows on both sides are compared: a product is ``new``, ``missing`` from the cards or
    ``repriced``. A null price differs from any number. Unchanged products have no row. Both sides
    are grouped by product, so the join needs no further shuffle.
    """
    def current(rows: DataFrame, side: str) -> DataFrame:
        return latest_rows(rows).select("pdt_id", F.col("price").alias(f"{side}_price"),
                                        F.col("crawled_at").alias(f"{side}_seen"))

    both = current(stored, "old").join(
        current(cards.withColumn("crawled_at", F.col("fetched_at")), "new"), "pdt_id", "full")
    change = (F.when(F.col("old_seen").isNull(), "new").when(F.col("new_seen").isNull(), "missing")
              .when(~F.col("old_price").eqNullSafe(F.col("new_price")), "repriced"))
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "pdt_id", "change", "old_price", "new_price",
        F.greatest("old_seen", "new_seen").alias("last_seen"))


def duplicate_rows(products: DataFrame) -> DataFrame:
    """Distinct rows stored at least twice (all columns compared, nulls equal)."""
    return (products.groupBy(*PRODUCT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def price_history(products: DataFrame) -> DataFrame:
    """First, latest, lowest and highest listed price per product and its price changes.

    Each distinct crawl time takes the highest price among its rows; ``changes`` counts
    neighbouring crawl times whose prices differ. Rows are first reduced to one per
    (product, crawl time), so the window only sees a product's distinct crawls.
    """
    priced = products.filter(F.col("price").isNotNull())
    per_crawl = priced.groupBy("pdt_id", "crawled_at").agg(
        F.max("price").alias("price"), F.min("price").alias("low"))
    w = Window.partitionBy("pdt_id").orderBy("crawled_at")
    flagged = per_crawl.withColumn(
        "changed", (F.lag("price").over(w) != F.col("price")).cast("int"))
    return flagged.groupBy("pdt_id").agg(
        F.count(F.lit(1)).alias("crawls"),
        F.min_by("price", "crawled_at").alias("first_price"),
        F.max_by("price", "crawled_at").alias("last_price"),
        F.min("low").alias("min_price"),
        F.max("price").alias("max_price"),
        F.coalesce(F.sum("changed"), F.lit(0)).cast("bigint").alias("changes"),
    )
