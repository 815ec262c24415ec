"""How far products meet what shoppers wish for, counted without pairing shoppers and products.

Both sides use the columns of a survey answer and of a feature row: a product meets a score wish
if its score is at least as high, the price wish if it costs at most the budget, and the skin-type
wish if the indicator of the shopper's letter is set.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosmoseg.functions import SCORE_FEATURES
from cosmoseg.operators import dominance, numbering

WISHES = [*SCORE_FEATURES, "price", "skin_type", "all"]


def skin_letter() -> Column:
    """The letter whose skin-type indicator is set."""
    return F.coalesce(*[F.when(F.col(f"skintype_{x}") == 1, x) for x in "abcd"])


def match_counts(shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """(user_id, matches, cheapest_pdt_id): the products that meet all wishes of each shopper."""
    return dominance.dominating_counts(
        shoppers.withColumnRenamed("skin_type", "skin"), products.withColumn("skin", skin_letter()),
        "skin", SCORE_FEATURES, "price", "user_id", "pdt_id")


def relaxed_counts(shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """(user_id, wish, matches, cheapest_pdt_id): what giving up one wish would bring.

    Six rows for each shopper whose wishes no product meets: the products that meet the other five.
    A wish given up is one that every product meets: no least score, no budget, or the skin ``any``,
    under which every product is listed a second time.
    """
    unmet = match_counts(shoppers, products).filter("matches = 0").select("user_id")
    asked = shoppers.join(unmet, "user_id", "left_semi").withColumn(
        "wish", F.explode(F.array(*map(F.lit, WISHES[:-1]))))

    def unless_given_up(name: str, met_by_all) -> Column:
        return F.when(F.col("wish") == name, F.lit(met_by_all)).otherwise(F.col(name))

    asked = asked.select(
        F.struct("user_id", "wish").alias("asked"), unless_given_up("skin_type", "any").alias("skin"),
        unless_given_up("price", math.inf).alias("price"),
        *[unless_given_up(c, -math.inf).alias(c) for c in SCORE_FEATURES])
    listed = products.withColumn("skin", F.explode(F.array(skin_letter(), F.lit("any"))))
    return dominance.dominating_counts(
        asked, listed.filter("skin is not null"), "skin", SCORE_FEATURES, "price", "asked", "pdt_id").select(
        "asked.*", "matches", "cheapest_pdt_id")


def _pairs_at_least(offered: DataFrame, wished: DataFrame) -> int:
    """The number of pairs of rows (value offered, value wished) with offered >= wished.

    Only the distinct values are put in order; each wished value looks up how many rows lie below.
    """
    values = (offered.select("value", F.lit(1).alias("o"), F.lit(0).alias("w"))
              .union(wished.select("value", F.lit(0), F.lit(1)))
              .groupBy("value").agg(F.sum("o").alias("o"), F.sum("w").alias("w")))
    below = numbering.running_total(values, ["value"], "o", "below")
    n = offered.count()
    return below.agg(F.sum(F.col("w") * (F.lit(n) - F.col("below")))).first()[0] or 0


def pairs_meeting(shoppers: DataFrame, products: DataFrame) -> dict[str, int]:
    """For each wish, how many pairs of a shopper and a product meet it."""
    def values(df: DataFrame, value: Column) -> DataFrame:
        return df.select(value.cast("double").alias("value"))

    found = {c: _pairs_at_least(values(products, F.col(c)), values(shoppers, F.col(c))) for c in SCORE_FEATURES}
    found["price"] = _pairs_at_least(values(products, -F.col("price")), values(shoppers, -F.col("price")))
    letters = shoppers.groupBy("skin_type").agg(F.count("*").alias("s")).join(
        products.groupBy(skin_letter().alias("skin_type")).agg(F.count("*").alias("p")), "skin_type")
    found["skin_type"] = letters.agg(F.sum(F.col("s") * F.col("p"))).first()[0] or 0
    found["all"] = match_counts(shoppers, products).agg(F.sum("matches")).first()[0] or 0
    return found


def wish_report(recommended: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per wish: how many ``recommended`` (user_id, pdt_id) products meet it, beside the
    share of all pairs of these shoppers and ``products`` that do. Shares are null without rows."""
    spark = recommended.sparkSession
    asked = shoppers.join(recommended.select("user_id"), "user_id", "left_semi")
    offers = products.select("pdt_id", *[F.col(c).alias(f"p_{c}") for c in [*SCORE_FEATURES, "price"]],
                             skin_letter().alias("p_skin"))
    rows = recommended.select("user_id", "pdt_id").join(shoppers, "user_id").join(offers, "pdt_id")
    fits = {c: F.col(f"p_{c}") >= F.col(c) for c in SCORE_FEATURES}
    fits |= {"price": F.col("p_price") <= F.col("price"), "skin_type": F.col("p_skin") == F.col("skin_type")}
    fits["all"] = reduce(Column.__and__, fits.values())
    met = rows.agg(F.count("*").alias("n"), *[F.count_if(fit).alias(wish) for wish, fit in fits.items()]).first()
    n, pairs = met["n"], asked.count() * products.count()
    by_chance = pairs_meeting(asked, products) if pairs else {}
    return spark.createDataFrame(
        [(w, n, met[w], met[w] / n if n else None, by_chance[w] / pairs if n else None) for w in WISHES],
        "wish string, shoppers bigint, met bigint, met_share double, random_share double")
