import numpy as np
import pytest
from pyspark.sql import functions as F

from cosmoseg.functions import FEATURE_COLUMNS
from cosmoseg.models import classifiers as clf
from cosmoseg.models import segmentation
from cosmoseg.operators import sampling
from cosmoseg.operators.features import MinMaxScaler
from cosmoseg.plans.features import load_frames
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def feature_rows(spark):
    return load_frames(spark, data_dir("sf0.01")).features.cache()


def test_kmeans_fixed_point_and_price_order(spark, feature_rows):
    seg = segmentation.kmeans_segments(feature_rows, k=5, n_init=2, seed=1).toPandas()
    assert len(seg) == feature_rows.count() and seg.pdt_id.is_unique
    x = seg[FEATURE_COLUMNS].to_numpy(float)
    centres = np.array([x[seg.cluster == c].mean(axis=0) for c in range(5)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), seg.cluster.to_numpy()]
    assert (own <= d.min(axis=1) + 1e-6).all()
    prices = [seg[seg.cluster == c].price.mean() for c in range(5)]
    assert prices == sorted(prices)


@pytest.fixture(scope="module")
def split(spark, feature_rows):
    labelled = feature_rows.withColumn(
        "label", F.least(F.lit(4), F.greatest(F.lit(0), F.floor((F.col("price") - 5000) / 20200)))
        .cast("int"))
    parts = sampling.stratified_split(labelled, "label").cache()
    train = parts.filter(F.col("role") == "train")
    test = parts.filter(F.col("role") == "test")
    scaler = MinMaxScaler.fit(train)
    return scaler.transform(train).cache(), scaler.transform(test).cache()


def _laws(pred, n_labels):
    rows = pred.collect()
    for r in rows:
        assert abs(sum(r.probabilities) - 1) < 1e-6
        assert r.probability >= 1 / n_labels - 1e-9
        assert r.prediction == r.probabilities.index(max(r.probabilities))
    return rows


def test_logistic_and_tree_laws(split):
    train, test = split
    k = train.select("label").distinct().count()
    lr = clf.fit_logistic_ovr(train, FEATURE_COLUMNS)
    _laws(lr.predict(test), k)
    tree = clf.fit_decision_tree(train, FEATURE_COLUMNS, seed=11)
    rows = _laws(tree.predict(test), k)
    leaves = {}
    for r in rows:
        leaves.setdefault(r.leaf, set()).add((r.prediction, round(r.probability, 9)))
    assert len(leaves) <= 8 and all(len(v) == 1 for v in leaves.values())


def test_soft_vote_is_mean_of_members(split):
    train, test = split
    members = [clf.fit_knn(train, FEATURE_COLUMNS), clf.fit_logistic_ovr(train, FEATURE_COLUMNS),
               clf.fit_decision_tree(train, FEATURE_COLUMNS, seed=11)]
    vote = {r.pdt_id: r for r in clf.soft_vote(members).predict(test).collect()}
    parts = [{r.pdt_id: r.probabilities for r in m.predict(test).collect()} for m in members]
    for pid, r in vote.items():
        mean = np.mean([np.array(p[pid]) for p in parts], axis=0)
        assert np.allclose(mean, r.probabilities)
        assert r.prediction == int(np.argmax(mean))


def test_ensembles_beat_majority_class(split):
    train, test = split
    counts = [r["count"] for r in test.groupBy("label").count().collect()]
    majority = max(counts) / sum(counts)
    for model in [clf.fit_random_forest(train, FEATURE_COLUMNS, n_trees=50),
                  clf.fit_boosted_trees(train, FEATURE_COLUMNS, rounds=5)]:
        pred = model.predict(test)
        acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        assert acc > majority


def test_far_away_prices_leave_no_cluster_empty(spark):
    prices = [10.0] * 50 + [20.0] * 50 + [30.0] * 50 + [40.0, 1_000_000.0]
    rows = spark.createDataFrame([(str(k), p) for k, p in enumerate(prices)], "pdt_id string, price double")
    found = segmentation.kmeans_segments(rows, k=5, n_init=2, cols=["price"])
    assert found.select("cluster").distinct().count() == 5
    centres = [[10.0], [10.0], [10.0], [20.0], [1_000_000.0]]
    settled, _ = segmentation.lloyd_fixed_point(rows, ["price"], centres)
    assert settled.select("__c").distinct().count() == 5


def test_steps_over_all_rows_stay_few(spark, monkeypatch):
    price = np.random.default_rng(5).exponential(20_000, 30_000).cumsum() ** 0.5
    rows = spark.createDataFrame([(float(p),) for p in price], "price double").cache()
    centres = [[float(p)] for p in price[:5]]
    plain, steps = np.array(centres)[:, 0], 0
    while True:
        own = np.abs(price[:, None] - plain).argmin(axis=1)
        means, steps = np.array([price[own == c].mean() for c in range(5)]), steps + 1
        if np.allclose(means, plain, rtol=1e-13, atol=0):
            break
        plain = means

    taken, step = [], segmentation.step_over_all_rows
    monkeypatch.setattr(segmentation, "step_over_all_rows", lambda *a: taken.append(a) or step(*a))
    _, found = segmentation.lloyd_fixed_point(rows, ["price"], centres)
    assert np.allclose(np.array(found)[:, 0], plain, rtol=1e-9)
    assert len(taken) < 0.6 * steps


def test_fits_do_not_depend_on_partitions(spark, split, feature_rows):
    train, test = split
    seen = []
    for parts in (1, 7):
        model = clf.fit_random_forest(train.repartition(parts, F.rand(parts)), FEATURE_COLUMNS, 20)
        scored = sorted((r.pdt_id, r.prediction) for r in model.predict(test).collect())
        segments = segmentation.kmeans_segments(
            feature_rows.repartition(parts, F.rand(parts)), n_init=2).select("pdt_id", "cluster")
        seen.append((scored, sorted(map(tuple, segments.collect()))))
    assert seen[0] == seen[1]
