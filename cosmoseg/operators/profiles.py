"""Shopper survey answers: validation, latest valid submission, and feature encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosmoseg.functions import FEATURE_COLUMNS, SCORE_FEATURES, SKIN_LETTERS
from cosmoseg.operators.features import one_hot

PROFILE_COLUMNS = ["user_id", "spreadability", "irritation", "stickiness", "scent", "price",
                   "skin_type", "answered_at"]


def normalised_skin(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def invalid_reason(df: DataFrame) -> Column:
    """The first rule a submission breaks, or null for a valid one."""
    reason = F.lit(None).cast("string")
    checks = [("missing_answer", F.lit(False))]
    nulls = F.lit(False)
    for c in SCORE_FEATURES + ["price", "skin_type"]:
        nulls = nulls | F.col(c).isNull()
    checks = [("missing_answer", nulls)]
    out_of_range = F.lit(False)
    for c in SCORE_FEATURES:
        out_of_range = out_of_range | (F.col(c) < 0) | (F.col(c) > 200)
    checks.append(("score_out_of_range", out_of_range))
    checks.append(("bad_budget", (F.col("price") <= 0) | F.isnan("price")))
    checks.append(("bad_skin_type", ~normalised_skin(F.col("skin_type")).isin(*SKIN_LETTERS)))
    for name, cond in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return reason


def split_profiles(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid submissions with normalised skin type, invalid ones with their reason)."""
    tagged = profiles.withColumn("reason", invalid_reason(profiles))
    valid = (tagged.filter(F.col("reason").isNull())
             .withColumn("skin_type", normalised_skin(F.col("skin_type"))).drop("reason"))
    return valid.select(*PROFILE_COLUMNS), tagged.filter(F.col("reason").isNotNull())


def latest_valid(valid: DataFrame) -> DataFrame:
    """Each shopper's valid submission with the latest time; ties go to the smallest answers.

    One group-by per shopper with ``max_by``; the order key puts later times first and,
    at equal times, smaller answers first, so exact duplicates collapse too.
    """
    order = F.struct(F.col("answered_at"),
                     *[(-F.col(c)).alias(c) for c in SCORE_FEATURES],
                     (-F.col("price")).alias("price"),
                     (-F.ascii("skin_type")).alias("skin"))
    row = F.struct(*PROFILE_COLUMNS[1:])
    chosen = valid.groupBy("user_id").agg(F.max_by(row, order).alias("r"))
    return chosen.select("user_id", *[F.col(f"r.{c}").alias(c) for c in PROFILE_COLUMNS[1:]])


def clean_profiles(profiles: DataFrame) -> DataFrame:
    valid, _ = split_profiles(profiles)
    return latest_valid(valid)


def encode_profiles(clean: DataFrame, *keep: str) -> DataFrame:
    """The nine model features of each shopper's answer, in feature order; then columns to keep."""
    return one_hot(clean).select("user_id", *FEATURE_COLUMNS, *keep)
