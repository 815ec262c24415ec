"""Feature rows: completeness rules, encoding, scaling and quick looks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosmoseg.functions import FEATURE_COLUMNS, SCORE_FEATURES, SKIN_LETTERS

REQUIRED_ANSWERS = ["irritation", "skin_type", "stickiness", "scent"]
EXAMINED = ["spreadability", "skin_type", "irritation", "stickiness", "scent", "price"]


def complete_products(pivoted: DataFrame, prices: DataFrame,
                      required: list[str] = REQUIRED_ANSWERS) -> DataFrame:
    """Pivoted answers joined one-to-one with the mean price; rows missing any required
    answer are dropped (spreadability and price may still be null)."""
    joined = pivoted.join(prices, "pdt_id", "inner")
    keep = F.lit(True)
    for c in required:
        keep = keep & F.col(c).isNotNull()
    return joined.filter(keep).select(
        "pdt_id", "spreadability", "skin_type", "irritation", "stickiness", "scent", "price")


def one_hot(df: DataFrame, col: str = "skin_type", levels: list[str] = SKIN_LETTERS,
            prefix: str = "skintype") -> DataFrame:
    """One 0/1 column per level; the levels are fixed so every column always exists."""
    return df.withColumns({f"{prefix}_{x}": (F.col(col) == x).cast("int") for x in levels})


def cast_scores(df: DataFrame, cols: list[str] = SCORE_FEATURES) -> DataFrame:
    """Truncates the scores to integers."""
    return df.withColumns({c: F.col(c).cast("int") for c in cols})


def encode_features(complete: DataFrame) -> DataFrame:
    """Completed products with all five answers and a price, as the nine model features."""
    full = complete.filter(F.col("spreadability").isNotNull() & F.col("price").isNotNull())
    encoded = cast_scores(one_hot(full))
    return encoded.select("pdt_id", *FEATURE_COLUMNS)


def missing_answers(products_ids: DataFrame, pivoted: DataFrame,
                    prices: DataFrame) -> DataFrame:
    """Why products drop out: the chosen answers or price each id lacks, in fixed order."""
    rows = products_ids.join(pivoted, "pdt_id", "left").join(prices, "pdt_id", "left")
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in EXAMINED]),
                       lambda x: x.isNotNull())
    return rows.select("pdt_id", missing.alias("missing")).filter(F.size("missing") > 0)


@dataclass
class MinMaxScaler:
    """Column minimum and maximum fitted on some rows; transform maps to (x-min)/(max-min).

    A constant column maps to 0. Values outside the fitted range are not clipped.
    """

    cols: list[str]
    mins: dict[str, float]
    maxs: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> "MinMaxScaler":
        aggs = []
        for c in cols:
            aggs += [F.min(c).cast("double").alias(f"min_{c}"),
                     F.max(c).cast("double").alias(f"max_{c}")]
        row = df.agg(*aggs).first()
        return cls(cols, {c: row[f"min_{c}"] for c in cols}, {c: row[f"max_{c}"] for c in cols})

    def scaled(self, c: str, value: F.Column | None = None) -> F.Column:
        x = (F.col(c) if value is None else value).cast("double")
        lo, hi = self.mins[c], self.maxs[c]
        if lo is None or hi is None or hi == lo:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(lo)) / F.lit(hi - lo)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.scaled(c) for c in self.cols})


def minmax_scale(df: DataFrame, cols: list[str] = FEATURE_COLUMNS,
                 fit_on: DataFrame | None = None) -> DataFrame:
    """Scales each column to [0, 1] by the minimum and maximum of ``fit_on`` (default df)."""
    return MinMaxScaler.fit(fit_on if fit_on is not None else df, cols).transform(df)


def preview(df: DataFrame, n: int = 20, key: str = "pdt_id") -> DataFrame:
    """The n rows with the smallest key in text order (a distributed top-n)."""
    return df.orderBy(key).limit(n)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: ordinal, name, Spark SQL type, non-null count, and the row count."""
    names = [f.name for f in df.schema.fields]
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(names)])
    stack_args = []
    for i, f in enumerate(df.schema.fields):
        stack_args += [F.lit(i), F.lit(f.name), F.lit(f.dataType.simpleString().lower()),
                       F.col(f"__nn{i}")]
    stacked = counts.select(
        F.col("__rows").alias("rows"),
        F.stack(F.lit(len(names)), *stack_args).alias(
            "ordinal", "column_name", "data_type", "non_null"))
    return stacked.select(F.col("ordinal").cast("int"), "column_name", "data_type",
                          F.col("non_null").cast("bigint"), F.col("rows").cast("bigint"))


def cluster_members(segments: DataFrame, clusters: list[int],
                    cluster_col: str = "cluster") -> DataFrame:
    """All products of the chosen segments: the proposed product filter."""
    return segments.filter(F.col(cluster_col).isin(*clusters))
