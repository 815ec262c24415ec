"""Feature jobs: from stored product and review rows to one feature row per product.

The whole chain is one lazy plan: clean and score the review rows, choose one answer per
product and question in a single group-by, join the mean price, encode. Only the
``features`` table write materialises it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoseg.operators import features as feat
from cosmoseg.operators import products as prod
from cosmoseg.operators import reviews as rev
from cosmoseg.plans.sql_parts import (
    ANSWER_CODES_CTE,
    CLEAN_ROWS_CTE,
    FEATURE_CTES,
    PIVOT_CTE,
    PRICES_CTE,
    SCORED_CTE,
    with_ctes,
)
from cosmoseg.sources.inputs import read_table
from cosmoseg.sources.store import TableStore


@dataclass
class FeatureFrames:
    """The stages of the feature chain over one pair of input tables."""

    products: DataFrame
    reviews: DataFrame
    clean: DataFrame
    scored: DataFrame
    pivot: DataFrame
    prices: DataFrame
    complete: DataFrame
    features: DataFrame


def feature_frames(products: DataFrame, reviews: DataFrame, agg: str = "first") -> FeatureFrames:
    """Builds the chain; ``agg='total'`` sums every answer of a question's latest snapshot."""
    clean = rev.clean_review_rows(reviews)
    scored = rev.score_rows(clean)
    if agg == "first":
        pivot = rev.pivot_scores(scored)
    elif agg == "total":
        pivot = rev.pivot_total_scores(scored)
    else:
        raise ValueError(f"agg must be 'first' or 'total', not {agg!r}")
    prices = prod.mean_price(products, clean)
    # the pivot holds answered products only, so prices need not be restricted to them first
    complete = feat.complete_products(pivot, prod.listed_prices(products))
    return FeatureFrames(products, reviews, clean, scored, pivot, prices, complete,
                         feat.encode_features(complete))


def load_frames(spark: SparkSession, data_dir: str, agg: str = "first") -> FeatureFrames:
    return feature_frames(read_table(spark, data_dir, "products"),
                          read_table(spark, data_dir, "review_detail"), agg)


def build_features(spark: SparkSession, data_dir: str, agg: str = "first",
                   store: TableStore | None = None) -> DataFrame:
    """Replaces the ``features`` table and returns its rows."""
    store = store or TableStore(spark)
    return store.replace_table(load_frames(spark, data_dir, agg).features, "features")


def build_features_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """build_features with per-question totals over the latest snapshot."""
    return build_features(spark, data_dir, agg="total")


def clean_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.clean_review_rows(read_table(spark, data_dir, "review_detail"))


def weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.weighted_scores(clean_review_rows(spark, data_dir))


def pivot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.pivot_scores(rev.score_rows(clean_review_rows(spark, data_dir)))


def mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_frames(spark, data_dir).prices


def complete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_frames(spark, data_dir).complete


def one_hot_skin_type(spark: SparkSession, data_dir: str) -> DataFrame:
    complete = load_frames(spark, data_dir).complete
    return feat.one_hot(complete).select("pdt_id", "skintype_a", "skintype_b", "skintype_c",
                                         "skintype_d")


def join_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.join_reviews(read_table(spark, data_dir, "products"),
                             read_table(spark, data_dir, "review_detail"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.profile_columns(load_frames(spark, data_dir).complete)


def preview_features(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return feat.preview(load_frames(spark, data_dir).features, n)


def incomplete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed products left out of the features, with what each one lacks."""
    frames = load_frames(spark, data_dir)
    ids = (frames.products.select("pdt_id").distinct()
           .join(frames.reviews.select("pdt_id").distinct(), "pdt_id", "left_semi"))
    prices = frames.products.groupBy("pdt_id").agg(F.avg("price").alias("price"))
    return feat.missing_answers(ids, frames.pivot, prices)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.minmax_scale(load_frames(spark, data_dir).features)


CLEAN_REVIEW_ROWS_SQL = with_ctes(ANSWER_CODES_CTE, CLEAN_ROWS_CTE) + "SELECT * FROM clean_rows"

WEIGHTED_SCORES_SQL = with_ctes(ANSWER_CODES_CTE, CLEAN_ROWS_CTE, SCORED_CTE) + """
SELECT pdt_id, review_detailquestion, response_pos, crawled_at, feature, score, category
FROM scored"""

PIVOT_SCORES_SQL = with_ctes(ANSWER_CODES_CTE, CLEAN_ROWS_CTE, SCORED_CTE, PIVOT_CTE) + \
    "SELECT * FROM pivoted"

MEAN_PRICE_SQL = with_ctes(ANSWER_CODES_CTE, CLEAN_ROWS_CTE, PRICES_CTE) + "SELECT * FROM prices"

COMPLETE_PRODUCTS_SQL = FEATURE_CTES + "SELECT * FROM complete"

ONE_HOT_SKIN_TYPE_SQL = FEATURE_CTES + """
SELECT pdt_id, CAST(skin_type = 'a' AS INTEGER) AS skintype_a,
       CAST(skin_type = 'b' AS INTEGER) AS skintype_b,
       CAST(skin_type = 'c' AS INTEGER) AS skintype_c,
       CAST(skin_type = 'd' AS INTEGER) AS skintype_d
FROM complete"""

BUILD_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM features"

PREVIEW_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM features ORDER BY pdt_id LIMIT 20"

JOIN_REVIEWS_SQL = """
SELECT p.pdt_id, p.product_name, p.brand_name, p.price, p.review_num,
       p.crawled_at AS product_crawled_at, r.review_detailquestion, r.response,
       r.response_percent, r.response_pos, r.crawled_at AS review_crawled_at
FROM products p JOIN review_detail r ON p.pdt_id = r.pdt_id"""

INCOMPLETE_PRODUCTS_SQL = with_ctes(ANSWER_CODES_CTE, CLEAN_ROWS_CTE, SCORED_CTE, PIVOT_CTE) + """,
ids AS (SELECT DISTINCT pdt_id FROM products WHERE pdt_id IN (SELECT pdt_id FROM review_detail)),
all_prices AS (SELECT pdt_id, avg(price) AS price FROM products GROUP BY pdt_id),
checked AS (
  SELECT i.pdt_id, list_filter([
      CASE WHEN v.spreadability IS NULL THEN 'spreadability' END,
      CASE WHEN v.skin_type IS NULL THEN 'skin_type' END,
      CASE WHEN v.irritation IS NULL THEN 'irritation' END,
      CASE WHEN v.stickiness IS NULL THEN 'stickiness' END,
      CASE WHEN v.scent IS NULL THEN 'scent' END,
      CASE WHEN a.price IS NULL THEN 'price' END], lambda x: x IS NOT NULL) AS missing
  FROM ids i LEFT JOIN pivoted v ON i.pdt_id = v.pdt_id LEFT JOIN all_prices a ON i.pdt_id = a.pdt_id)
SELECT pdt_id, missing FROM checked WHERE len(missing) > 0"""

PROFILE_COLUMNS_SQL = FEATURE_CTES + """
SELECT * FROM (VALUES (0, 'pdt_id', 'string'), (1, 'spreadability', 'double'),
                      (2, 'skin_type', 'string'), (3, 'irritation', 'double'),
                      (4, 'stickiness', 'double'), (5, 'scent', 'double'), (6, 'price', 'double'))
  AS c(ordinal, column_name, data_type)
CROSS JOIN LATERAL (
  SELECT CAST(CASE c.ordinal WHEN 0 THEN count(pdt_id) WHEN 1 THEN count(spreadability)
              WHEN 2 THEN count(skin_type) WHEN 3 THEN count(irritation)
              WHEN 4 THEN count(stickiness) WHEN 5 THEN count(scent) ELSE count(price) END
              AS BIGINT) AS non_null,
         CAST(count(*) AS BIGINT) AS rows
  FROM complete)"""

MINMAX_SCALE_SQL = FEATURE_CTES + """,
bounds AS (SELECT min(spreadability) a0, max(spreadability) b0, min(irritation) a1, max(irritation) b1,
                  min(stickiness) a2, max(stickiness) b2, min(scent) a3, max(scent) b3,
                  min(price) a4, max(price) b4, min(skintype_a) a5, max(skintype_a) b5,
                  min(skintype_b) a6, max(skintype_b) b6, min(skintype_c) a7, max(skintype_c) b7,
                  min(skintype_d) a8, max(skintype_d) b8 FROM features)
SELECT pdt_id,
  CASE WHEN b0 = a0 THEN 0.0 ELSE (spreadability - a0) / (b0 - a0) END AS spreadability,
  CASE WHEN b1 = a1 THEN 0.0 ELSE (irritation - a1) / (b1 - a1) END AS irritation,
  CASE WHEN b2 = a2 THEN 0.0 ELSE (stickiness - a2) / (b2 - a2) END AS stickiness,
  CASE WHEN b3 = a3 THEN 0.0 ELSE (scent - a3) / (b3 - a3) END AS scent,
  CASE WHEN b4 = a4 THEN 0.0 ELSE (price - a4) / (b4 - a4) END AS price,
  CASE WHEN b5 = a5 THEN 0.0 ELSE (skintype_a - a5) / (b5 - a5) END AS skintype_a,
  CASE WHEN b6 = a6 THEN 0.0 ELSE (skintype_b - a6) / (b6 - a6) END AS skintype_b,
  CASE WHEN b7 = a7 THEN 0.0 ELSE (skintype_c - a7) / (b7 - a7) END AS skintype_c,
  CASE WHEN b8 = a8 THEN 0.0 ELSE (skintype_d - a8) / (b8 - a8) END AS skintype_d
FROM features, bounds"""
