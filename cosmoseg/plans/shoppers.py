"""Shopper jobs: clean survey answers and encode them as model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cosmoseg.operators import profiles as prof
from cosmoseg.operators import wishes
from cosmoseg.plans.sql_parts import FEATURE_CTES
from cosmoseg.sources.inputs import read_table
from cosmoseg.sources.store import TableStore


def clean_profiles(spark: SparkSession, data_dir: str,
                   store: TableStore | None = None) -> DataFrame:
    """Each shopper's latest valid survey answer; invalid submissions are quarantined."""
    valid, invalid = prof.split_profiles(read_table(spark, data_dir, "profiles"))
    (store or TableStore(spark)).replace_table(invalid, "quarantine_profiles")
    return prof.latest_valid(valid)


def encode_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = prof.split_profiles(read_table(spark, data_dir, "profiles"))
    return prof.encode_profiles(prof.latest_valid(valid))


def filter_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies each shopper's wishes as a product filter: how many products have every
    score at least the wish, a price within the budget and the shopper's skin type, and
    which of them is cheapest (ties to the smaller pdt_id)."""
    from cosmoseg.plans.features import load_frames

    return wishes.match_counts(clean_profiles(spark, data_dir), load_frames(spark, data_dir).features)


def relax_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """For shoppers whose wishes no product meets: how many products each of the six wishes
    keeps from them on its own, and the cheapest of these (ties to the smaller pdt_id)."""
    from cosmoseg.plans.features import load_frames

    return wishes.relaxed_counts(clean_profiles(spark, data_dir), load_frames(spark, data_dir).features)


VALID_PROFILES_CTE = """valid AS (
  SELECT user_id, spreadability, irritation, stickiness, scent, price,
         lower(regexp_replace(skin_type, '^\\s+|\\s+$', '', 'g')) AS skin_type, answered_at
  FROM profiles
  WHERE user_id IS NOT NULL AND spreadability IS NOT NULL AND irritation IS NOT NULL
    AND stickiness IS NOT NULL AND scent IS NOT NULL AND price IS NOT NULL
    AND skin_type IS NOT NULL
    AND spreadability BETWEEN 0 AND 200 AND irritation BETWEEN 0 AND 200
    AND stickiness BETWEEN 0 AND 200 AND scent BETWEEN 0 AND 200 AND price > 0
    AND lower(regexp_replace(skin_type, '^\\s+|\\s+$', '', 'g')) IN ('a', 'b', 'c', 'd')),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY answered_at DESC,
      spreadability, irritation, stickiness, scent, price, skin_type) AS rn FROM valid)
  WHERE rn = 1)"""

CLEAN_PROFILES_SQL = "WITH " + VALID_PROFILES_CTE + """
SELECT user_id, spreadability, irritation, stickiness, scent, price, skin_type, answered_at
FROM latest"""

ENCODE_PROFILES_SQL = "WITH " + VALID_PROFILES_CTE + """
SELECT user_id, spreadability, irritation, stickiness, scent, price,
       CAST(skin_type = 'a' AS INTEGER) AS skintype_a, CAST(skin_type = 'b' AS INTEGER) AS skintype_b,
       CAST(skin_type = 'c' AS INTEGER) AS skintype_c, CAST(skin_type = 'd' AS INTEGER) AS skintype_d
FROM latest"""

FILTER_MATCH_COUNTS_SQL = "WITH " + VALID_PROFILES_CTE + """,
""" + FEATURE_CTES[len("WITH "):] + """,
matched AS (
  SELECT s.user_id, f.pdt_id, f.price
  FROM latest s JOIN features f
    ON f.spreadability >= s.spreadability AND f.irritation >= s.irritation
   AND f.stickiness >= s.stickiness AND f.scent >= s.scent AND f.price <= s.price
   AND ((s.skin_type = 'a' AND f.skintype_a = 1) OR (s.skin_type = 'b' AND f.skintype_b = 1)
     OR (s.skin_type = 'c' AND f.skintype_c = 1) OR (s.skin_type = 'd' AND f.skintype_d = 1)))
SELECT s.user_id, CAST(count(m.pdt_id) AS BIGINT) AS matches,
       arg_min(m.pdt_id, (m.price, m.pdt_id)) AS cheapest_pdt_id
FROM latest s LEFT JOIN matched m ON s.user_id = m.user_id
GROUP BY s.user_id"""

RELAX_FILTER_SQL = "WITH " + VALID_PROFILES_CTE + """,
""" + FEATURE_CTES[len("WITH "):] + """,
pairs AS (
  SELECT s.user_id, f.pdt_id, f.price, list_filter([
      CASE WHEN f.spreadability < s.spreadability THEN 'spreadability' END,
      CASE WHEN f.irritation < s.irritation THEN 'irritation' END,
      CASE WHEN f.stickiness < s.stickiness THEN 'stickiness' END,
      CASE WHEN f.scent < s.scent THEN 'scent' END,
      CASE WHEN f.price > s.price THEN 'price' END,
      CASE WHEN CASE s.skin_type WHEN 'a' THEN f.skintype_a WHEN 'b' THEN f.skintype_b
                WHEN 'c' THEN f.skintype_c ELSE f.skintype_d END = 0 THEN 'skin_type' END],
      lambda x: x IS NOT NULL) AS unmet
  FROM latest s CROSS JOIN features f),
wishes AS (
  SELECT user_id, unnest(['spreadability', 'irritation', 'stickiness', 'scent', 'price',
                          'skin_type']) AS wish
  FROM latest WHERE user_id NOT IN (SELECT user_id FROM pairs WHERE len(unmet) = 0))
SELECT w.user_id, w.wish, CAST(count(p.pdt_id) AS BIGINT) AS matches,
       arg_min(p.pdt_id, (p.price, p.pdt_id)) AS cheapest_pdt_id
FROM wishes w LEFT JOIN pairs p ON p.user_id = w.user_id AND p.unmet = [w.wish]
GROUP BY w.user_id, w.wish"""
