"""Classifiers that predict a product's segment from its scaled features.

Every ``fit_*`` returns a model whose ``predict(df)`` adds ``probabilities`` (one entry per
label 0..max label), ``prediction`` (the arg-max, ties to the smaller label) and
``probability`` (the predicted label's entry). The linear model is applied as a Spark
expression; tree models use Spark ML's own transform.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cache

from pyspark import Broadcast
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoseg.models import knn as knn_mod
from cosmoseg.session import right_sized


def label_counts(train: DataFrame, label: str = "label") -> dict[int, int]:
    return {int(r[label]): int(r["n"]) for r in
            train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights n_total / (K x n_label) for each label present."""
    counts = label_counts(train, label)
    total, k = sum(counts.values()), len(counts)
    rows = [(lab, n, total / (k * n)) for lab, n in sorted(counts.items())]
    return train.sparkSession.createDataFrame(rows, f"{label} int, n bigint, weight double")


def _weight_col(counts: dict[int, int], label: str) -> Column:
    total, k = sum(counts.values()), len(counts)
    m = F.create_map(*[x for lab, n in counts.items() for x in (F.lit(lab), F.lit(total / (k * n)))])
    return m[F.col(label)]


def _assemble(df: DataFrame, cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol="__features",
                           handleInvalid="keep").transform(df)


def with_prediction(df: DataFrame, probs: Column) -> DataFrame:
    out = df.withColumn("probabilities", probs)
    best = F.array_max("probabilities")
    return out.withColumns({
        "prediction": (F.array_position("probabilities", best) - 1).cast("int"),
        "probability": best,
    })


@dataclass
class Model:
    """A fitted classifier: ``probs(df)`` gives the per-label probability array column."""

    name: str
    n_labels: int
    probs: Callable[[DataFrame], DataFrame]
    extra: dict = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        return self.probs(df)


def fit_knn(train: DataFrame, cols: list[str], k: int = 5, label: str = "label",
            key: str = "pdt_id") -> Model:
    return knn_model(knn_mod.Neighbours.fit(train, cols, label, key), cols, k)


def knn_model(rows: knn_mod.Neighbours, cols: list[str], k: int = 5) -> Model:
    n_labels = int(rows.labels.max(initial=0)) + 1

    @cache
    def sent(spark: SparkSession) -> Broadcast:  # once, however often the model predicts
        return knn_mod.send(rows, spark, k)

    def probs(df: DataFrame) -> DataFrame:
        return with_prediction(df, knn_mod.vote_shares(sent(df.sparkSession), cols, n_labels))

    return Model("knn", n_labels, probs, {"rows": rows})


def fit_logistic_ovr(train: DataFrame, cols: list[str], c: float = 1.0, label: str = "label",
                     max_iter: int = 200) -> Model:
    """One binary L2 logistic model per label (that label against the rest).

    Each binary problem is balanced on its own: both sides weigh n / 2. With
    ``standardization=False`` and regParam = 1 / (C x sum of weights) Spark minimises the
    same objective as C x sum(w x loss) + |beta|^2 / 2. Probabilities are the per-label
    sigmoids divided by their sum.
    """
    counts = label_counts(train, label)
    n = sum(counts.values())
    n_labels = max(counts) + 1
    assembled = _assemble(train, cols).select("__features", label).cache()
    def fit_one(lab: int):
        n_pos = counts[lab]
        n_neg = n - n_pos
        w = F.when(F.col(label) == lab, F.lit(n / (2 * n_pos))).otherwise(F.lit(n / (2 * n_neg)))
        data = assembled.select("__features", (F.col(label) == lab).cast("double").alias("y"),
                                w.alias("w"))
        lr = LogisticRegression(featuresCol="__features", labelCol="y", weightCol="w",
                                regParam=1.0 / (c * n), elasticNetParam=0.0,
                                standardization=False, maxIter=max_iter, tol=1e-9)
        m = lr.fit(data)
        return lab, (list(m.coefficients.toArray()), float(m.intercept))

    # The binary problems are independent Spark jobs; they run concurrently.
    labels = [lab for lab in sorted(counts) if n - counts[lab] > 0]
    with ThreadPoolExecutor(max_workers=max(1, len(labels))) as pool:
        coefs: dict[int, tuple[list[float], float]] = dict(pool.map(fit_one, labels))
    assembled.unpersist()
    # a label without a counterpart is certain, one that never occurs impossible
    return logistic_model([coefs.get(lab, ([0.0] * len(cols), math.inf if lab in counts else -math.inf))
                           for lab in range(n_labels)], cols)


def logistic_model(coefs: list[tuple[list[float], float]], cols: list[str]) -> Model:
    """The model with these coefficients and intercept for each label."""
    def probs(df: DataFrame) -> DataFrame:
        raw = []
        for beta, b0 in coefs:
            margin = F.lit(b0)
            for col, bj in zip(cols, beta):
                margin = margin + F.col(col).cast("double") * F.lit(bj)
            raw.append(1.0 / (1.0 + F.exp(-margin)))
        arr = F.array(*raw)
        total = F.aggregate(arr, F.lit(0.0), lambda a, v: a + v)
        return with_prediction(df, F.transform(arr, lambda v: v / total))

    return Model("logistic", len(coefs), probs, {"coefficients": coefs})


def _tree_probs(model, cols: list[str], n_labels: int, leaf: bool = False):
    def probs(df: DataFrame) -> DataFrame:
        out = model.transform(_assemble(df, cols))
        arr = vector_to_array(F.col(model.getProbabilityCol()))
        padded = F.transform(F.sequence(F.lit(0), F.lit(n_labels - 1)),
                             lambda i: F.coalesce(F.get(arr, i), F.lit(0.0)))
        extra = [F.col(model.getLeafCol()).cast("int").alias("leaf")] if leaf else []
        res = out.select(*df.columns, *extra, padded.alias("__padded"))
        return with_prediction(res, F.col("__padded")).drop("__padded")

    return probs


_OUT = {"probabilityCol": "__prob", "rawPredictionCol": "__rawp", "predictionCol": "__pred"}


def fit_decision_tree(train: DataFrame, cols: list[str], max_depth: int = 3,
                      balanced: bool = True, seed: int = 11, label: str = "label",
                      max_bins: int = 256) -> Model:
    """Gini tree; with ``balanced`` each row weighs n / (K x n_label). ``leaf`` is the id
    of the leaf a row reaches."""
    counts = label_counts(train, label)
    n_labels = max(counts) + 1
    data = _assemble(train, cols).withColumn(
        "__w", _weight_col(counts, label) if balanced else F.lit(1.0))
    tree = DecisionTreeClassifier(featuresCol="__features", labelCol=label, weightCol="__w",
                                  maxDepth=max_depth, impurity="gini", seed=seed,
                                  maxBins=max_bins, leafCol="__leaf", minInstancesPerNode=1,
                                  **_OUT)
    model = tree.fit(data.withColumn(label, F.col(label).cast("double")))
    return tree_model(model, cols, n_labels)


def tree_model(model: DecisionTreeClassificationModel, cols: list[str], n_labels: int) -> Model:
    return Model("tree", n_labels, _tree_probs(model, cols, n_labels, leaf=True),
                 {"model": model})


def fit_random_forest(train: DataFrame, cols: list[str], n_trees: int = 1000,
                      max_depth: int = 5, seed: int = 1, label: str = "label",
                      max_bins: int = 64) -> Model:
    """Bagged trees on bootstrap samples, trying sqrt(9) = 3 features per split."""
    counts = label_counts(train, label)
    n_labels = max(counts) + 1
    forest = RandomForestClassifier(featuresCol="__features", labelCol=label,
                                    numTrees=n_trees, maxDepth=max_depth,
                                    featureSubsetStrategy="sqrt", bootstrap=True, seed=seed,
                                    maxBins=max_bins, impurity="gini", maxMemoryInMB=1024,
                                    cacheNodeIds=True, **_OUT)
    rows = right_sized(train)
    model = forest.fit(_assemble(rows, cols).withColumn(label, F.col(label).cast("double")))
    rows.unpersist()
    return Model("random_forest", n_labels, _tree_probs(model, cols, n_labels), {"model": model})


def fit_boosted_trees(train: DataFrame, cols: list[str], rounds: int = 20, max_depth: int = 5,
                      subsample: float = 0.5, seed: int = 1, step: float = 0.3,
                      label: str = "label", max_bins: int = 64) -> Model:
    """Multiclass boosting as one binary gradient-boosted model per label.

    Each round fits a depth-5 tree on half of the training rows. Per-label probabilities
    are the binary models' outputs divided by their sum. No L1 penalty is applied.
    """
    counts = label_counts(train, label)
    n_labels = max(counts) + 1
    rows = right_sized(train)
    assembled = _assemble(rows, cols)

    def fit_one(lab: int):
        data = assembled.withColumn("__y", (F.col(label) == lab).cast("double"))
        gbt = GBTClassifier(featuresCol="__features", labelCol="__y", maxIter=rounds,
                            maxDepth=max_depth, subsamplingRate=subsample, seed=seed,
                            stepSize=step, maxBins=max_bins, cacheNodeIds=True,
                            maxMemoryInMB=512)
        model = gbt.fit(data)
        model.setProbabilityCol(f"__p{lab}")
        model.setRawPredictionCol(f"__r{lab}")
        model.setPredictionCol(f"__y{lab}")
        return lab, model

    # One binary booster per label; the fits are independent and run concurrently.
    labels = sorted(counts) if len(counts) > 1 else []
    with ThreadPoolExecutor(max_workers=max(1, len(labels))) as pool:
        models = dict(pool.map(fit_one, labels))
    rows.unpersist()

    def probs(df: DataFrame) -> DataFrame:
        out = _assemble(df, cols)
        for lab, m in models.items():
            out = m.transform(out)
        raw = []
        for lab in range(n_labels):
            if lab in models:
                raw.append(F.get(vector_to_array(F.col(f"__p{lab}")), 1))
            else:
                raw.append(F.lit(1.0 if lab in counts else 0.0))
        raw_df = out.select(*df.columns, F.array(*raw).alias("__raw"))
        total = F.aggregate(F.col("__raw"), F.lit(0.0), lambda a, x: a + x)
        return with_prediction(raw_df, F.transform(F.col("__raw"), lambda v: v / total)) \
            .drop("__raw")

    return Model("boosted_trees", n_labels, probs, {"models": models})


def soft_vote(models: list[Model], name: str = "soft_vote") -> Model:
    """Equal-weight mean of the members' probability arrays, then the arg-max."""
    n_labels = max(m.n_labels for m in models)

    def probs(df: DataFrame) -> DataFrame:
        out = df
        for i, m in enumerate(models):
            out = m.predict(out.select(*df.columns, *[f"__p{j}" for j in range(i)])).withColumn(
                f"__p{i}", F.col("probabilities"))
        arrs = [F.col(f"__p{i}") for i in range(len(models))]
        mean = F.transform(F.sequence(F.lit(0), F.lit(n_labels - 1)), lambda j: sum(
            (F.coalesce(F.get(a, j), F.lit(0.0)) for a in arrs), F.lit(0.0)) / F.lit(
            float(len(models))))
        return with_prediction(out, mean).select(*df.columns, "probabilities", "prediction",
                                                 "probability")

    return Model(name, n_labels, probs, {"members": models})
