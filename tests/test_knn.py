import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cosmoseg.models import knn


def _data(spark, n_train, n_query, dims, seed):
    # Made-up points on a coarse grid, so distance ties and duplicate rows occur.
    rng = np.random.default_rng(seed)
    cols = [f"x{i}" for i in range(dims)]
    train = rng.integers(0, 4, size=(n_train, dims)) / 4.0
    query = rng.integers(0, 5, size=(n_query, dims)) / 4.0
    t_rows = [(f"t{i:04d}", int(i % 3), *map(float, v)) for i, v in enumerate(train)]
    q_rows = [(f"q{i:04d}", *map(float, v)) for i, v in enumerate(query)]
    schema = ", ".join(f"{c} double" for c in cols)
    t = spark.createDataFrame(t_rows, f"pdt_id string, label int, {schema}")
    q = spark.createDataFrame(q_rows, f"pdt_id string, {schema}")
    return t, q, train, query, cols, t_rows


@pytest.mark.parametrize("n_train,dims,k", [(400, 3, 5), (150, 5, 5), (3, 2, 5), (700, 2, 1)])
def test_exact_neighbours_match_brute_force(spark, n_train, dims, k):
    t, _, train, query, cols, t_rows = _data(spark, n_train, 60, dims, n_train)
    model = knn.Neighbours.fit(t, cols, None, "pdt_id")
    places, _ = model.search(query, k)
    keys = [row[0] for row in t_rows]
    for i, v in enumerate(query):
        d = np.sqrt(((train - v) ** 2).sum(axis=1))
        order = sorted(range(len(keys)), key=lambda j: (round(d[j], 12), keys[j]))[:k]
        assert list(model.keys[places[i]]) == [keys[j] for j in order]


def test_knn_vote_breaks_ties_to_smaller_label(spark):
    t, q, *_ = _data(spark, 300, 40, 3, 1)
    out = knn.knn_classify(t, q, ["x0", "x1", "x2"], 5).collect()
    assert len(out) == 40
    for r in out:
        assert abs(sum(r.probabilities) - 1) < 1e-9
        assert r.probability == r.votes / 5
        best = max(r.probabilities)
        assert r.prediction == r.probabilities.index(best)


def test_approx_neighbours_cover_every_query(spark):
    t, q, *_ = _data(spark, 300, 40, 3, 2)
    nn = knn.approx_nearest_neighbours(t, q, ["x0", "x1", "x2"], 5)
    assert {r.q for r in nn.select("q").distinct().collect()} == {f"q{i:04d}" for i in range(40)}


def test_approx_neighbours_in_sparse_regions_come_from_all_rows(spark):
    # Made-up points: a dense square and, far from it, five single ones.
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.random((2 * knn.MAX_ROWS, 2)), [[10 + i / 4, 10] for i in range(5)]])
    train = spark.createDataFrame(pd.DataFrame(points, columns=["x0", "x1"])).withColumn(
        "pdt_id", F.when(F.col("x1") == 10, F.concat(F.lit("far"), "x0")).otherwise(F.uuid()))
    query = spark.createDataFrame([("q", 10.3, 10.1)], "pdt_id string, x0 double, x1 double")
    found = knn.approx_nearest_neighbours(train.cache(), query, ["x0", "x1"], 5).collect()
    assert [r.n for r in sorted(found, key=lambda r: r["rank"])] == [
        "far10.25", "far10.5", "far10.0", "far10.75", "far11.0"]


def test_a_query_meets_few_of_many_labelled_rows():
    # Made-up points: four even scores, one with a long tail, and a letter as four columns.
    rng = np.random.default_rng(6)

    def points(n):
        return np.column_stack([rng.integers(0, 200, (n, 4)) / 200, rng.lognormal(-2, 0.5, n),
                                np.eye(4)[rng.integers(0, 4, n)]])

    rows, queries = points(20_000), points(200)
    rows[5_000:9_000] = rows[0]  # one point many times over
    queries[0] = rows[0]
    boxes = knn.Boxes(rows, 5)
    met = []
    near_leaves = boxes._near_leaves
    boxes._near_leaves = lambda *args: met.append(near_leaves(*args)) or met[-1]
    places, distances = boxes.search(queries)
    for query, found, distance in zip(queries, places, distances):
        apart = np.sqrt(sum((rows[:, i] - query[i]) ** 2 for i in range(9)))
        assert found.tolist() == np.lexsort((np.arange(len(rows)), apart))[:5].tolist()
        assert distance.tolist() == apart[found].tolist()
    assert sum(len(query) for query, _ in met) * boxes.places.shape[1] < 0.1 * len(rows) * len(queries)
