"""Data-quality rules for stored product and review rows.

Each report is a single aggregation pass that counts the rows breaking every rule at
once, plus one distinct count for repeated rows; the quarantine keeps the breaking rows
with the list of rules they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosmoseg.functions import ANSWER_CODES, MAKEUP_KEYWORDS, QUESTION_KEYWORDS, contains_any

_SPACE = r"(?U)^\s+|\s+$"


def trimmed(c: Column) -> Column:
    """Text without leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(c, _SPACE, "")


def product_rules() -> dict[str, Column]:
    price, brand, pid, name = (F.col(c) for c in ("price", "brand_name", "pdt_id",
                                                  "product_name"))
    return {
        "no_price": price.isNull(),
        "bad_price": price <= 0,
        "no_brand": brand.isNull() | (trimmed(brand) == ""),
        "bad_id": pid.isNull() | ~pid.rlike(r"^[0-9]+$"),
        "padded_name": name != trimmed(name),
    }


def review_rules() -> dict[str, Column]:
    pct, resp, q = F.col("response_percent"), F.col("response"), F.col("review_detailquestion")
    null_pct = pct.isNull() | F.isnan(pct)
    return {
        "null_percent": null_pct,
        "zero_percent": ~null_pct & (pct == 0),
        "bad_percent": ~null_pct & ((pct < 0) | (pct > 100) | (pct != F.floor(pct))),
        "unknown_response": ~resp.isin(*ANSWER_CODES.keys()),
        "padded_response": resp != trimmed(resp),
        "makeup_question": contains_any(q, MAKEUP_KEYWORDS),
        "other_question": ~contains_any(q, [k for k, _ in QUESTION_KEYWORDS])
        & ~contains_any(q, MAKEUP_KEYWORDS),
    }


def rule_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule (plus 'repeated_row'): rows breaking it and the table's row count."""
    counts = df.agg(F.count(F.lit(1)).alias("__total"),
                    *[F.count(F.when(c, True)).alias(name) for name, c in rules.items()]).first()
    distinct = df.distinct().count()
    total = counts["__total"]
    values = [(name, int(counts[name])) for name in rules] + [("repeated_row", total - distinct)]
    spark = df.sparkSession
    return spark.createDataFrame([(n, v, total) for n, v in values],
                                 "rule string, rows bigint, total bigint")


def rule_breakers(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows breaking at least one rule, with the names of the rules they break."""
    broken = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules.items()]),
                      lambda x: x.isNotNull())
    return df.withColumn("rules", broken).filter(F.size("rules") > 0)
