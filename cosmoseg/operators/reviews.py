"""Review-summary rows: recode answers, score them and pivot them per product.

Every aggregation here groups by product (and question) and has a partial,
map-side stage, so a product holding a large share of the rows (a pinned best seller
with many snapshots) is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosmoseg.functions import (
    MAKEUP_KEYWORDS,
    QUESTION_KEYWORDS,
    SKIN_LETTERS,
    answer_code,
    contains_any,
    question_feature,
)

FEATURES = [feature for _, feature in QUESTION_KEYWORDS]


def recode_responses(reviews: DataFrame, col: str = "response") -> DataFrame:
    """Adds ``score_code`` (numeric answers) and ``skin_letter`` (skin-type answers)."""
    code = answer_code(F.col(col))
    return reviews.withColumns({
        "score_code": code.try_cast("int"),
        "skin_letter": F.when(code.isin(*SKIN_LETTERS), code),
    })


def exclude_questions(df: DataFrame, keywords: list[str] = MAKEUP_KEYWORDS,
                      col: str = "review_detailquestion") -> DataFrame:
    """Drops rows whose question mentions any keyword; the product's other rows stay."""
    return df.filter(~contains_any(F.col(col), keywords))


def clean_review_rows(reviews: DataFrame) -> DataFrame:
    """Rows that carry a real answer to a skincare question, with their codes.

    Answers are matched on their exact text; a row needs a code and a non-zero share,
    and make-up questions are dropped. Repeated rows stay as often as they occur.
    """
    coded = recode_responses(reviews)
    pct = F.col("response_percent")
    kept = coded.filter(pct.isNotNull() & ~F.isnan(pct) & (pct != 0)
                        & (F.col("score_code").isNotNull() | F.col("skin_letter").isNotNull()))
    return exclude_questions(kept).select(
        "pdt_id", "review_detailquestion", "response", "response_percent", "response_pos",
        "crawled_at", "score_code", "skin_letter")


def score_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows with ``feature``, ``score`` and ``category``; answer text and share kept."""
    score = (F.col("score_code") * F.col("response_percent")).cast("double")
    return clean.select(
        "pdt_id", "review_detailquestion", "response", "response_percent", "response_pos",
        "crawled_at",
        question_feature(F.col("review_detailquestion")).alias("feature"),
        score.alias("score"),
        F.when(score.isNull(), F.col("skin_letter")).alias("category"),
    )


def weighted_scores(clean: DataFrame) -> DataFrame:
    """Scores each cleaned answer as code x share; skin answers carry their letter.

    ``feature`` is the column the question maps to by keyword (null when none does).
    """
    return score_rows(clean).select(
        "pdt_id", "review_detailquestion", "response_pos", "crawled_at", "feature", "score",
        "category")


def _choice_order() -> F.Column:
    """Latest snapshot, then first answer on the page, then highest score / earliest letter."""
    return F.struct(
        F.col("crawled_at"),
        -F.col("response_pos"),
        F.coalesce(F.col("score"), F.lit(float("-inf"))),
        F.coalesce(-F.ascii(F.col("category")), F.lit(-(1 << 20))),
    )


def pivot_scores(weighted: DataFrame) -> DataFrame:
    """One row per product with the chosen answer to each of the five questions.

    A single group-by on ``pdt_id`` with one ``max_by`` per question: the pivot, the
    choice of the first answer and the null handling happen in one aggregation.
    """
    order = _choice_order()
    value = F.struct("score", "category")
    aggs = []
    for feature in FEATURES:
        hit = F.col("feature") == feature
        aggs.append(F.max_by(F.when(hit, value), F.when(hit, order)).alias(feature))
    wide = weighted.filter(F.col("feature").isNotNull()).groupBy("pdt_id").agg(*aggs)
    return wide.select(
        "pdt_id",
        F.col("spreadability.score").alias("spreadability"),
        F.col("skin_type.category").alias("skin_type"),
        F.col("irritation.score").alias("irritation"),
        F.col("stickiness.score").alias("stickiness"),
        F.col("scent.score").alias("scent"),
    )


def pivot_total_scores(scored: DataFrame) -> DataFrame:
    """Like pivot_scores, but a question's score totals every answer of its latest snapshot.

    Per product and question only the rows of the latest ``crawled_at`` count, each
    distinct (answer, share, position) once. Scores are summed; the skin letter is the
    one with the largest summed share, ties to the earliest letter.
    """
    rows = scored.filter(F.col("feature").isNotNull())
    # Distinct answers per snapshot: (response, share, position) identify an answer.
    distinct = rows.groupBy("pdt_id", "feature", "crawled_at", "response", "response_percent",
                            "response_pos").agg(F.max("score").alias("score"),
                                                F.max("category").alias("category"))
    letter_sums = [F.sum(F.when(F.col("category") == x, F.col("response_percent")))
                   .alias(f"pct_{x}") for x in SKIN_LETTERS]
    per_snapshot = distinct.groupBy("pdt_id", "feature", "crawled_at").agg(
        F.sum("score").alias("total"), *letter_sums)
    latest = per_snapshot.groupBy("pdt_id", "feature").agg(
        F.max_by(F.struct("total", *[f"pct_{x}" for x in SKIN_LETTERS]),
                 F.col("crawled_at")).alias("snap"))
    # Skin letter with the largest summed share; ties go to the earliest letter.
    best = F.lit(None).cast("string")
    best_pct = F.lit(None).cast("double")
    for x in SKIN_LETTERS:
        pct = F.col(f"snap.pct_{x}")
        better = pct.isNotNull() & (best_pct.isNull() | (pct > best_pct))
        best = F.when(better, F.lit(x)).otherwise(best)
        best_pct = F.when(better, pct).otherwise(best_pct)
    latest = latest.select("pdt_id", "feature", F.col("snap.total").alias("total"),
                           best.alias("letter"))
    wide = latest.groupBy("pdt_id").agg(*[
        F.max(F.when(F.col("feature") == f, F.col("letter" if f == "skin_type" else "total")))
        .alias(f) for f in FEATURES])
    return wide.select("pdt_id", "spreadability", "skin_type", "irritation", "stickiness",
                       "scent")
