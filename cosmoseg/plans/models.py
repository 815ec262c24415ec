"""Segment and model jobs: k-means segments, the six-model comparison and recommendations.

Segments are fitted on the feature rows; labels for the classifiers are the segment
numbers. The split, the scaler (fitted on training rows only) and the models are built
once per job by ``train_models`` and shared by every output of that job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoseg.functions import FEATURE_COLUMNS
from cosmoseg.models import classifiers as clf
from cosmoseg.models import evaluation, saved, segmentation
from cosmoseg.operators import profiles as prof
from cosmoseg.operators import sampling
from cosmoseg.operators.features import MinMaxScaler
from cosmoseg.plans.features import load_frames
from cosmoseg.sources.inputs import read_table
from cosmoseg.session import right_sized
from cosmoseg.sources.store import TableStore

MODEL_ORDER = ["knn", "logistic", "tree", "soft_vote", "random_forest", "boosted_trees"]
VOTERS = ["knn", "logistic", "tree"]


def segment_products(spark: SparkSession, data_dir: str, k: int = 5, n_init: int = 10,
                     seed: int = 1, scale: bool = False, store: TableStore | None = None,
                     features: DataFrame | None = None) -> DataFrame:
    """Clusters the feature rows into k segments and replaces the ``segments`` table.

    ``features`` (e.g. the stored ``features`` table) is used when given; otherwise the
    feature rows are built from the raw tables in ``data_dir``.
    """
    store = store or TableStore(spark)
    if features is None:
        features = load_frames(spark, data_dir).features
    features = features.cache()
    segments = segmentation.kmeans_segments(features, k=k, n_init=n_init, seed=seed, scale=scale)
    out = store.replace_table(segments, "segments")
    features.unpersist()
    return out


def segment_products_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """segment_products on min-max scaled features (the output keeps unscaled values)."""
    return segment_products(spark, data_dir, scale=True)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean features of each segment written by segment_products in this run."""
    return segmentation.cluster_profile(segment_products(spark, data_dir))


@dataclass
class TrainedModels:
    """Split, training scaler and fitted models over labelled feature rows."""

    labelled: DataFrame
    train: DataFrame
    test: DataFrame
    scaler: MinMaxScaler
    models: dict[str, clf.Model]

    def scaled(self, df: DataFrame) -> DataFrame:
        return self.scaler.transform(df)


def train_models(labelled: DataFrame, which: list[str] = MODEL_ORDER, rounds: int = 20,
                 n_trees: int = 1000, seed: int = 1, fit_on: str = "train") -> TrainedModels:
    """Splits 80/20 by label, scales by the training rows and fits the chosen models."""
    split = right_sized(sampling.stratified_split(labelled, "label", 0.2, seed))
    train = split.filter(F.col("role") == "train")
    test = split.filter(F.col("role") == "test")
    scaler = MinMaxScaler.fit(train, FEATURE_COLUMNS)
    fit_rows = right_sized(scaler.transform(train if fit_on == "train" else test))
    cols = FEATURE_COLUMNS
    need = set(which) | (set(VOTERS) if "soft_vote" in which else set())
    fitters = {
        "knn": lambda: clf.fit_knn(fit_rows, cols),
        "logistic": lambda: clf.fit_logistic_ovr(fit_rows, cols),
        "tree": lambda: clf.fit_decision_tree(fit_rows, cols, seed=11),
        "random_forest": lambda: clf.fit_random_forest(fit_rows, cols, n_trees=n_trees, seed=seed),
        "boosted_trees": lambda: clf.fit_boosted_trees(fit_rows, cols, rounds=rounds, seed=seed),
    }
    # The fits are independent Spark jobs; they run concurrently.
    names = [n for n in fitters if n in need]
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        fitted = dict(zip(names, pool.map(lambda n: fitters[n](), names)))
    models: dict[str, clf.Model] = {}
    for name in MODEL_ORDER:
        if name == "soft_vote" and "soft_vote" in need:
            models[name] = clf.soft_vote([fitted[v] for v in VOTERS])
        elif name in fitted:
            models[name] = fitted[name]
    return TrainedModels(split, train, test, scaler, models)


def _labelled_segments(segments: DataFrame) -> DataFrame:
    return segments.withColumn("label", F.col("cluster"))


def _comparison(trained: TrainedModels, which: list[str]) -> DataFrame:
    train_s = right_sized(trained.scaled(trained.train))
    test_s = right_sized(trained.scaled(trained.test))
    def score(name: str):
        model = trained.models[name]
        n_train, c_train = evaluation.accuracy_counts(model.predict(train_s))
        n_test, c_test = evaluation.accuracy_counts(model.predict(test_s))
        return (name, n_train, n_test, c_train / n_train if n_train else None,
                c_test / n_test if n_test else None)

    with ThreadPoolExecutor(max_workers=max(1, len(which))) as pool:
        rows = list(pool.map(score, which))
    spark = trained.train.sparkSession
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, "
                                       "train_accuracy double, test_accuracy double")


def compare_models(spark: SparkSession, data_dir: str, rounds: int = 20, n_init: int = 10,
                   store: TableStore | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Train and held-out accuracy of the six classifiers; writes ``model_comparison``."""
    store = store or TableStore(spark)
    if segments is None:
        segments = segment_products(spark, data_dir, n_init=n_init, store=store)
    trained = train_models(_labelled_segments(segments), MODEL_ORDER, rounds=rounds)
    return store.replace_table(_comparison(trained, MODEL_ORDER), "model_comparison")


def select_model(spark: SparkSession, data_dir: str, force: str | None = None) -> DataFrame:
    return evaluation.select_model(compare_models(spark, data_dir), force)


def refit_scores_on_test_rows(spark: SparkSession, data_dir: str, n_init: int = 10) -> DataFrame:
    """Accuracy of four models fitted on the test rows and scored on those same rows."""
    segments = segment_products(spark, data_dir, n_init=n_init)
    which = ["knn", "logistic", "tree", "soft_vote"]
    trained = train_models(_labelled_segments(segments), which, fit_on="test")
    test_s = trained.scaled(trained.test).cache()
    rows = []
    for name in which:
        n, c = evaluation.accuracy_counts(trained.models[name].predict(test_s))
        rows.append((name, n, c / n if n else None))
    return spark.createDataFrame(rows, "model string, n_test bigint, refit_accuracy double")


def _shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = prof.split_profiles(read_table(spark, data_dir, "profiles"))
    return prof.encode_profiles(prof.latest_valid(valid))


def train_recommender(segments: DataFrame) -> saved.Recommender:
    trained = train_models(_labelled_segments(segments), ["soft_vote"])
    return saved.Recommender(segments, trained.scaler, trained.models["soft_vote"])


def predict_segment(spark: SparkSession, data_dir: str, n_init: int = 10) -> DataFrame:
    segments = segment_products(spark, data_dir, n_init=n_init)
    return train_recommender(segments).predict(_shoppers(spark, data_dir))


def segments_and_recommendations(spark: SparkSession, data_dir: str, seed: int = 1, n_init: int = 10,
                                 store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """The segments and the ``recommendations`` drawn from them, both stored; none from no products."""
    store = store or TableStore(spark)
    segments = segment_products(spark, data_dir, n_init=n_init, store=store)
    if segments.isEmpty():
        recs = spark.createDataFrame([], "user_id bigint, cluster int, pdt_id string")
    else:
        recs = train_recommender(segments).recommend(_shoppers(spark, data_dir), seed).drop("probability")
    return segments, store.replace_table(recs, "recommendations")


def recommend_products(spark: SparkSession, data_dir: str, seed: int = 1, n_init: int = 10,
                       store: TableStore | None = None) -> DataFrame:
    """One recommended product per shopper; writes ``recommendations``."""
    return segments_and_recommendations(spark, data_dir, seed, n_init, store)[1]


def train_version(spark: SparkSession, data_dir: str, store: TableStore, n_init: int = 10,
                  features: DataFrame | None = None) -> saved.Recommender:
    """Trains segments and recommender anew and saves both as the next version for serving.

    Earlier versions stay as they are. The new one counts once all of it is written.
    """
    segments = segment_products(spark, data_dir, n_init=n_init, store=store, features=features)
    version = store.new_version("recommender")
    saved.save(train_recommender(segments), version)
    store.complete(version)
    return saved.load(spark, version)


def latest_recommender(spark: SparkSession, store: TableStore) -> saved.Recommender:
    """The recommender that was saved last; an error if there is none."""
    version = store.latest_version("recommender")
    if version is None:
        raise ValueError(f"no trained recommender in {store.root}")
    return saved.load(spark, version)


def answer_shoppers(spark: SparkSession, data_dir: str, store: TableStore, seed: int = 1) -> DataFrame:
    """One product per shopper from the recommender saved last; fits nothing."""
    recommender = latest_recommender(spark, store)
    return store.replace_table(recommender.recommend(_shoppers(spark, data_dir), seed),
                               "served_recommendations")


def serve_recommendations(spark: SparkSession, data_dir: str, seed: int = 1, n_init: int = 10,
                          store: TableStore | None = None) -> DataFrame:
    """Trains and saves a recommender, then answers shoppers from what was saved."""
    store = store or TableStore(spark).of_input(data_dir)
    train_version(spark, data_dir, store, n_init)
    return answer_shoppers(spark, data_dir, store, seed)


def recommend_from_reviews(spark: SparkSession, data_dir: str, seed: int = 1, rounds: int = 20,
                           n_init: int = 10, store: TableStore | None = None) -> DataFrame:
    """The whole program: features, segments, model comparison, then recommendations."""
    from cosmoseg.plans.features import build_features

    store = store or TableStore(spark)
    features = build_features(spark, data_dir, store=store)
    return recommend_from_features(spark, data_dir, features, store, seed, rounds, n_init)


def recommend_from_features(spark: SparkSession, data_dir: str, features: DataFrame,
                            store: TableStore, seed: int = 1, rounds: int = 20,
                            n_init: int = 10) -> DataFrame:
    """Segments, model comparison and recommendations from stored features; none from none."""
    segments = segment_products(spark, data_dir, n_init=n_init, store=store, features=features)
    if segments.isEmpty():
        return store.replace_table(spark.createDataFrame(
            [], "user_id bigint, cluster int, pdt_id string"), "recommendations")
    trained = train_models(_labelled_segments(segments), MODEL_ORDER, rounds=rounds)
    store.replace_table(_comparison(trained, MODEL_ORDER), "model_comparison")
    recommender = saved.Recommender(segments, trained.scaler, trained.models["soft_vote"])
    recs = recommender.recommend(_shoppers(spark, data_dir), seed)
    return store.replace_table(recs.drop("probability"), "recommendations")


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely recommendations spread: shoppers per recommended product and share."""
    recs = recommend_products(spark, data_dir)
    total = recs.count()
    out = recs.groupBy("pdt_id", "cluster").agg(F.count(F.lit(1)).alias("recommendations"))
    return out.withColumn("share", F.col("recommendations") / F.lit(float(total or 1)))


def diverse_exposure_policy(spark: SparkSession, data_dir: str, slots: int = 5, seed: int = 1,
                            n_init: int = 10, store: TableStore | None = None) -> DataFrame:
    """Which products to show each shopper: ``slots`` distinct products of the predicted
    segment, every product of a segment equally likely in every slot.

    Instead of the same few best sellers for everyone, impressions spread evenly over all
    products of the segment that fits the shopper; writes ``exposure_plan``.
    """
    store = store or TableStore(spark)
    segments = segment_products(spark, data_dir, n_init=n_init, store=store)
    predicted = train_recommender(segments).predict(_shoppers(spark, data_dir)).drop("probability")
    plan = sampling.spread_picks(predicted, segments.select("cluster", "pdt_id"), slots, seed)
    return store.replace_table(plan.select("user_id", "cluster", F.col("slot").cast("int"),
                                           "pdt_id"), "exposure_plan")
