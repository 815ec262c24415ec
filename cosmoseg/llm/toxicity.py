"""Score texts for toxicity with a linear model over character n-grams, trained on labelled texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoseg.llm import tables

#: Character (byte) n-grams of lower-cased text, hashed to so many bits.
SIZES, BITS = (4, 5, 6), 20
#: The model is fitted on at most so many labelled texts, chosen by a hash of their ids.
MAX_LABELLED = 20_000
#: ... and looks at so many n-grams: those whose share differs most surely between the classes.
#: With 20,000 it ranks held-out texts no better and finds fewer of the toxic ones.
FEATURES = 4_000
#: N-grams in fewer of the labelled texts than this are left out.
MIN_TEXTS = 3
THRESHOLD = 0.3
#: Texts are scored in pieces of so many bytes, which bounds memory for very long ones.
PIECE = 1 << 20


def _grams(text: bytes) -> np.ndarray:
    """A hash for each n-gram at each place of ``text``."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    out, code = [], np.zeros(len(data), np.uint32)
    for k in range(max(SIZES)):
        if len(data) <= k:
            break
        code = (code[:len(data) - k] ^ data[k:]) * np.uint32(16777619)
        if k + 1 in SIZES:
            out.append((code * np.uint32(2654435761)) >> np.uint32(32 - BITS))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def present(text: str | None, wanted: np.ndarray) -> np.ndarray:
    """The distinct n-grams of a whole text for which ``wanted`` holds; null counts as empty."""
    data, found = b" " + (text or "").encode().lower() + b" ", []
    for at in range(0, len(data), PIECE):
        grams = _grams(data[at:at + PIECE + max(SIZES) - 1])
        found.append(np.unique(grams[wanted[grams]]))
    return np.unique(np.concatenate(found))


class Model(NamedTuple):
    """P(toxic) = sigmoid(bias + sum of the weights of the n-grams present)."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        used = self.weights != 0
        total = [self.bias + self.weights[present(t, used)].sum() for t in texts]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_logistic(rows: list[np.ndarray], scale: np.ndarray, toxic: np.ndarray,
                 steps: int = 500, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on the features present in each row, each with its own scale."""
    sizes = np.array([len(r) for r in rows])
    columns, owner = np.concatenate(rows).astype(np.intp), np.repeat(np.arange(len(rows)), sizes)
    values = scale[columns]
    weights, bias = np.zeros(len(scale)), float(np.log((toxic.mean() + 1e-6) / (1 - toxic.mean() + 1e-6)))
    norm = np.bincount(owner, values ** 2, len(rows))
    rate = 4 / (np.quantile(norm, 0.9) + 1)
    ahead, ahead_bias, last, last_bias = weights, bias, weights, bias
    for k in range(steps):  # Nesterov's accelerated gradient
        margin = np.bincount(owner, values * ahead[columns], len(rows)) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic) / len(rows)
        slope = np.bincount(columns, values * error[owner], len(scale)) + decay * ahead / len(rows)
        weights, bias = ahead - rate * slope, ahead_bias - rate * error.sum()
        pace = k / (k + 3)
        ahead, ahead_bias = weights + pace * (weights - last), bias + pace * (bias - last_bias)
        last, last_bias = weights, bias
    return weights * scale, bias


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Fits the model on the texts of ``labels`` (doc_id, toxic).

    N-grams are scaled by their naive Bayes log-count ratio: the logarithm of the share of toxic
    texts that hold one over the share of the others that do. Without labels, or with one kind
    alone, the score is the same for all texts.
    """
    chosen = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = tables.stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                          .select("text", "toxic"), "labelled")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, counts = np.ones(1 << BITS, bool), np.zeros((2, (1 << BITS) + 1), np.int64)
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                counts[toxic, present(text, every)] += 1
                counts[toxic, -1] += 1
        held = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (held, *counts[:, held])],
                                         ["gram", "clean", "toxic"])

    counts = tables.stored(
        texts.mapInArrow(counted, "gram long, clean long, toxic long")
        .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "grams")
    totals = counts.filter(F.col("gram") == 1 << BITS).agg(F.sum("clean"), F.sum("toxic")).head()
    n_clean, n_toxic = (n or 0 for n in totals)
    if not n_clean or not n_toxic:
        return Model(np.zeros(1 << BITS), 10.0 if n_toxic else -10.0)
    ratio = F.log((F.col("toxic") + 1) / (n_toxic + 2)) - F.log((F.col("clean") + 1) / (n_clean + 2))
    spread = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    features = (
        counts.filter((F.col("gram") < 1 << BITS) & (F.col("clean") + F.col("toxic") >= MIN_TEXTS))
        .select("gram", ratio.alias("ratio"), spread.alias("spread"))
        .orderBy(F.desc(F.abs("ratio") / F.col("spread")), "gram").limit(FEATURES)
        .toPandas().sort_values("gram"))
    best, ratios = features["gram"].to_numpy(np.int64), features["ratio"].to_numpy(float)
    wanted = np.zeros(1 << BITS, bool)
    wanted[best] = True

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.searchsorted(best, present(t, wanted)).astype("<u4").tobytes()
                    for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)],
                                             ["features", "toxic"])

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["features", "toxic"])
        weights, bias = fit_logistic([np.frombuffer(x, "<u4") for x in rows["features"]],
                                     ratios, rows["toxic"].to_numpy(float))
        return pd.DataFrame({"weights": [weights.tobytes()], "bias": [bias]})

    # one task fits the model, since the number of labelled texts is bounded
    found = (texts.mapInArrow(reduced, "features binary, toxic int").groupBy()
             .applyInPandas(fitted, "weights binary, bias double").head())
    weights, bias = np.zeros(1 << BITS), found["bias"]
    weights[best] = np.frombuffer(found["weights"])
    return Model(weights, bias)


def score(docs: DataFrame, model: Model, out: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that its text is toxic in ``out``; null is an empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # 8 MB

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(sent.value.score(texts.tolist()))

    return docs.withColumn(out, scored("text"))


def held_out(doc_id: Column, of: int = 4, part: int = 2) -> Column:
    """A fixed share of the documents, kept out of training to measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % of == part, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a model that never saw the labels of the held-out ones."""
    docs, labels = (tables.read(spark, folder, t) for t in ("documents", "labels"))
    model = train(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
