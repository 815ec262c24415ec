"""Quality and summary reports over the stored product and review rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoseg.functions import ANSWER_CODES, MAKEUP_KEYWORDS, contains_any
from cosmoseg.operators import products as prod
from cosmoseg.operators import quality
from cosmoseg.plans.features import load_frames
from cosmoseg.plans.sql_parts import FEATURE_CTES
from cosmoseg.sources.inputs import read_table
from cosmoseg.sources.store import TableStore


def validate_listing_rows(spark: SparkSession, data_dir: str,
                          store: TableStore | None = None) -> DataFrame:
    """Counts product rows breaking each rule and quarantines the breaking rows."""
    products = read_table(spark, data_dir, "products")
    rules = quality.product_rules()
    (store or TableStore(spark)).replace_table(quality.rule_breakers(products, rules),
                                               "quarantine_products")
    return quality.rule_counts(products, rules)


def misfiled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a review question about make-up, and whether skincare features include them."""
    current = prod.latest_rows(read_table(spark, data_dir, "products").select(*prod.PRODUCT_COLUMNS))
    makeup = (read_table(spark, data_dir, "review_detail")
              .filter(contains_any(F.col("review_detailquestion"), MAKEUP_KEYWORDS))
              .select("pdt_id", "review_detailquestion").distinct()
              .groupBy("pdt_id").agg(F.count("*").alias("questions")))
    featured = load_frames(spark, data_dir).features.select("pdt_id", F.lit(True).alias("in_features"))
    return (current.join(makeup, "pdt_id").join(featured, "pdt_id", "left")
            .select("pdt_id", "product_name", "brand_name", "questions",
                    F.coalesce("in_features", F.lit(False)).alias("in_features")))


def validate_review_rows(spark: SparkSession, data_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Counts review rows breaking each rule; quarantines rows breaking any rule but the 0% one."""
    reviews = read_table(spark, data_dir, "review_detail")
    rules = quality.review_rules()
    hard = {k: v for k, v in rules.items() if k != "zero_percent"}
    (store or TableStore(spark)).replace_table(quality.rule_breakers(reviews, hard),
                                               "quarantine_reviews")
    return quality.rule_counts(reviews, rules)


def duplicate_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows stored more than once, with their number of copies."""
    return prod.duplicate_rows(read_table(spark, data_dir, "products"))


def unknown_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer texts outside the scoring vocabulary: rows, products and questions per text."""
    reviews = read_table(spark, data_dir, "review_detail")
    unknown = reviews.filter(~F.col("response").isin(*ANSWER_CODES.keys()))
    return unknown.groupBy("response").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("pdt_id").alias("products"),
        F.countDistinct("review_detailquestion").alias("questions"))


def percent_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions of a page snapshot whose shares are missing or do not add up to 100."""
    reviews = read_table(spark, data_dir, "review_detail").distinct()
    pct = F.col("response_percent")
    null_pct = pct.isNull() | F.isnan(pct)
    groups = reviews.groupBy("pdt_id", "crawled_at", "review_detailquestion").agg(
        F.count(F.lit(1)).alias("answers"),
        F.coalesce(F.sum(F.when(~null_pct, pct)), F.lit(0.0)).alias("percent_sum"),
        F.max(null_pct).alias("has_null"))
    return groups.filter(F.col("has_null") | (F.col("percent_sum") != 100))


def question_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question wording and answer text: rows, products, mean share and 0% rows."""
    reviews = read_table(spark, data_dir, "review_detail")
    pct = F.col("response_percent")
    return reviews.groupBy("review_detailquestion", "response").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("pdt_id").alias("products"),
        F.avg(F.when(~F.isnan(pct), pct)).alias("mean_percent"),
        F.count(F.when(pct == 0, True)).alias("zero_rows"))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, latest, lowest and highest price per product and its number of changes."""
    return prod.price_history(read_table(spark, data_dir, "products").distinct())


_VOCAB = ", ".join(f"'{w}'" for w in ANSWER_CODES)

VALIDATE_LISTING_ROWS_SQL = """
WITH c AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE price IS NULL) AS no_price,
  count(*) FILTER (WHERE price <= 0) AS bad_price,
  count(*) FILTER (WHERE brand_name IS NULL OR trim(brand_name) = '') AS no_brand,
  count(*) FILTER (WHERE pdt_id IS NULL OR NOT regexp_full_match(pdt_id, '[0-9]+')) AS bad_id,
  count(*) FILTER (WHERE product_name <> trim(product_name)) AS padded_name
  FROM products),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM products))
SELECT r.rule, CAST(r.rows AS BIGINT) AS rows, CAST(c.total AS BIGINT) AS total
FROM c, d, LATERAL (VALUES ('no_price', c.no_price), ('bad_price', c.bad_price),
  ('no_brand', c.no_brand), ('bad_id', c.bad_id), ('padded_name', c.padded_name),
  ('repeated_row', c.total - d.n)) AS r(rule, rows)"""

VALIDATE_REVIEW_ROWS_SQL = f"""
WITH c AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE response_percent IS NULL OR isnan(response_percent)) AS null_percent,
  count(*) FILTER (WHERE response_percent = 0) AS zero_percent,
  count(*) FILTER (WHERE response_percent < 0 OR response_percent > 100
                   OR response_percent <> floor(response_percent)) AS bad_percent,
  count(*) FILTER (WHERE response NOT IN ({_VOCAB})) AS unknown_response,
  count(*) FILTER (WHERE response <> trim(response)) AS padded_response,
  count(*) FILTER (WHERE contains(review_detailquestion, '발색력')
      OR contains(review_detailquestion, '피부톤') OR contains(review_detailquestion, '지속력'))
      AS makeup_question,
  count(*) FILTER (WHERE NOT (contains(review_detailquestion, '발림성')
      OR contains(review_detailquestion, '피부타입') OR contains(review_detailquestion, '자극도')
      OR contains(review_detailquestion, '끈적임') OR contains(review_detailquestion, '향')
      OR contains(review_detailquestion, '발색력') OR contains(review_detailquestion, '피부톤')
      OR contains(review_detailquestion, '지속력'))) AS other_question
  FROM review_detail),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM review_detail))
SELECT r.rule, CAST(r.rows AS BIGINT) AS rows, CAST(c.total AS BIGINT) AS total
FROM c, d, LATERAL (VALUES ('null_percent', c.null_percent), ('zero_percent', c.zero_percent),
  ('bad_percent', c.bad_percent), ('unknown_response', c.unknown_response),
  ('padded_response', c.padded_response), ('makeup_question', c.makeup_question),
  ('other_question', c.other_question), ('repeated_row', c.total - d.n)) AS r(rule, rows)"""

DUPLICATE_LISTING_REPORT_SQL = """
SELECT pdt_id, product_name, brand_name, price, review_num, crawled_at,
       CAST(count(*) AS BIGINT) AS copies
FROM products GROUP BY ALL HAVING count(*) > 1"""

UNKNOWN_RESPONSES_SQL = f"""
SELECT response, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT pdt_id) AS BIGINT) AS products,
       CAST(count(DISTINCT review_detailquestion) AS BIGINT) AS questions
FROM review_detail WHERE response NOT IN ({_VOCAB}) GROUP BY response"""

PERCENT_SUM_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM review_detail),
g AS (SELECT pdt_id, crawled_at, review_detailquestion, CAST(count(*) AS BIGINT) AS answers,
             coalesce(sum(response_percent) FILTER (WHERE NOT isnan(response_percent)), 0.0)
               AS percent_sum,
             bool_or(response_percent IS NULL OR isnan(response_percent)) AS has_null
      FROM d GROUP BY pdt_id, crawled_at, review_detailquestion)
SELECT * FROM g WHERE has_null OR percent_sum <> 100"""

QUESTION_RESPONSE_SUMMARY_SQL = """
SELECT review_detailquestion, response, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT pdt_id) AS BIGINT) AS products,
       avg(response_percent) FILTER (WHERE NOT isnan(response_percent)) AS mean_percent,
       CAST(count(*) FILTER (WHERE response_percent = 0) AS BIGINT) AS zero_rows
FROM review_detail GROUP BY review_detailquestion, response"""

PRICE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM products WHERE price IS NOT NULL),
c AS (SELECT pdt_id, crawled_at, max(price) AS price, min(price) AS low FROM d
      GROUP BY pdt_id, crawled_at),
l AS (SELECT *, lag(price) OVER (PARTITION BY pdt_id ORDER BY crawled_at) AS prev FROM c)
SELECT pdt_id, CAST(count(*) AS BIGINT) AS crawls, arg_min(price, crawled_at) AS first_price,
       arg_max(price, crawled_at) AS last_price, min(low) AS min_price, max(price) AS max_price,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> price) AS BIGINT) AS changes
FROM l GROUP BY pdt_id"""

MISFILED_PRODUCTS_SQL = FEATURE_CTES + """,
current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pdt_id ORDER BY crawled_at DESC,
      price DESC NULLS LAST, product_name DESC, brand_name DESC NULLS LAST, review_num DESC) AS place FROM products)
  WHERE place = 1),
makeup AS (
  SELECT pdt_id, count(DISTINCT review_detailquestion) AS questions FROM review_detail
  WHERE contains(review_detailquestion, '발색력') OR contains(review_detailquestion, '피부톤')
     OR contains(review_detailquestion, '지속력')
  GROUP BY pdt_id)
SELECT c.pdt_id, c.product_name, c.brand_name, m.questions,
       c.pdt_id IN (SELECT pdt_id FROM features) AS in_features
FROM current c JOIN makeup m ON m.pdt_id = c.pdt_id"""
