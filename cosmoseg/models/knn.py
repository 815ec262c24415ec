"""k-nearest-neighbour classification against a bounded set of labelled rows.

The labelled rows are the model. At most ``MAX_ROWS`` of them, chosen by a hash of their keys, go
to every task, which looks up its own query rows in a tree of them. So a prediction needs no
shuffle, one row's answer doesn't depend on the others, and the work grows with the queries alone.
``approx_nearest_neighbours`` searches all labelled rows instead, through an index of buckets.
"""

from __future__ import annotations

import math
import random
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosmoseg.operators.sampling import seeded_hash
from cosmoseg.session import checkpoint_dir

#: Labelled rows that a classifier is fitted on: some 10 MB of nine features in every task.
MAX_ROWS = 100_000
#: Distances held at once by a task.
BLOCK = 4_000_000
#: Rows in a leaf of the tree, about.
LEAF = 32


class Neighbours(NamedTuple):
    """Labelled rows in ascending order of their keys."""

    keys: np.ndarray
    points: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, train: DataFrame, cols: list[str], label: str | None = "label",
            key: str = "pdt_id", max_rows: int = MAX_ROWS, seed: int = 7) -> Neighbours:
        chosen = (train.select(F.col(key).alias("key"), *[F.col(c).cast("double") for c in cols],
                               (F.col(label) if label else F.lit(0)).alias("__label"))
                  .orderBy(seeded_hash(seed, "key"), "key").limit(max_rows)
                  .toPandas().sort_values("key"))
        return cls(chosen["key"].to_numpy(), chosen[cols].to_numpy(float),
                   chosen["__label"].to_numpy(np.int64))

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of each query's k nearest rows, ties to the smaller key."""
        return Boxes(self.points, k).search(queries)


class Boxes:
    """Points in a binary tree of bounding boxes, to find the ``k`` nearest of them exactly.

    Boxes are halved where they spread most, if possible between different values. A query goes
    down into all boxes that are no farther away than the k-th nearest point of the leaf it falls
    in itself, so it meets few of the points. Of identical points only the first ``k`` are kept: no
    others can be chosen.
    """

    def __init__(self, points: np.ndarray, k: int):
        self.k = k = min(k, len(points))
        order = np.lexsort(points.T)  # stable, so identical points stay in order
        ranked = points[order]
        first = np.append(True, (ranked[1:] != ranked[:-1]).any(axis=1))[:len(points)]
        nth = np.arange(len(points)) - np.flatnonzero(first)[np.cumsum(first) - 1]
        boxes, leaves, nodes = [np.sort(order[nth < k])], [], []
        for rows in boxes:  # grows on the way
            inside = points[rows]
            node = {"low": inside.min(axis=0, initial=np.inf), "high": inside.max(axis=0, initial=-np.inf),
                    "axis": 0, "split": 0.0, "child": 0, "leaf": len(leaves)}
            if len(rows) <= max(LEAF, 2 * k):
                leaves.append(rows)
            else:
                axis = int(np.argmax(inside.std(axis=0)))
                by_value, middle = np.argsort(inside[:, axis], kind="stable"), len(rows) // 2
                value = inside[by_value, axis]
                cuts = k + np.flatnonzero(value[k:len(rows) - k + 1] != value[k - 1:len(rows) - k])
                cut = cuts[np.argmin(np.abs(cuts - middle))] if len(cuts) else middle
                node |= {"axis": axis, "split": value[cut], "child": len(boxes)}
                boxes += [rows[by_value[:cut]], rows[by_value[cut:]]]
            nodes.append(node)
        self.low, self.high, self.axis, self.split, self.child, self.leaf = (
            np.array([node[name] for node in nodes]) for name in nodes[0])
        size = max(map(len, leaves))
        self.places = np.stack([np.pad(rows, (0, size - len(rows)), constant_values=-1) for rows in leaves])
        self.points = np.where(self.places[None] < 0, np.inf, points.T[:, self.places])

    def _distances(self, queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """From each query to all points of the leaf beside it; infinite where a leaf has fewer."""
        total = np.zeros((len(queries), self.places.shape[1]))
        for i in range(queries.shape[1]):
            total += (queries[:, i, None] - self.points[i, leaves]) ** 2
        return np.sqrt(total)

    def _home_leaf(self, queries: np.ndarray) -> np.ndarray:
        node = np.zeros(len(queries), int)
        while len(inner := np.flatnonzero(self.child[node])):
            at = node[inner]
            node[inner] = self.child[at] + (queries[inner, self.axis[at]] >= self.split[at])
        return self.leaf[node]

    def _near_leaves(self, queries: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a query and a leaf whose box is within the query's reach, by query."""
        query, node, found = np.arange(len(queries)), np.zeros(len(queries), int), []
        while len(query):
            gap = np.zeros(len(query))
            for i in range(queries.shape[1]):  # summed like distances, so never above one of them
                at = queries[query, i]
                gap += np.maximum(np.maximum(self.low[node, i] - at, at - self.high[node, i]), 0) ** 2
            near = np.sqrt(gap) <= reach[query]
            query, node = query[near], node[near]
            inner = self.child[node] > 0
            found.append((query[~inner], self.leaf[node[~inner]]))
            query, left = np.repeat(query[inner], 2), self.child[node[inner]]
            node = np.stack([left, left + 1], axis=1).ravel()
        query, leaf = map(np.concatenate, zip(*found))
        order = np.argsort(query, kind="stable")
        return query[order], leaf[order]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of each query's nearest points, ties to the smaller place."""
        places = np.tile(np.arange(self.k), (len(queries), 1))  # for queries that aren't numbers
        distances = np.full((len(queries), self.k), np.nan)
        step = max(1, BLOCK // max(self.places.shape))
        for at in range(0, len(queries) if self.k else 0, step):
            part = queries[at:at + step]
            home = self._distances(part, self._home_leaf(part))
            reach = np.partition(home, self.k - 1, axis=1)[:, self.k - 1]
            query, leaf = self._near_leaves(part, reach)
            ends = np.searchsorted(query, np.arange(len(part) + 1))
            begin = 0
            while begin < len(part):  # as many queries as have no more than BLOCK distances
                most = ends[begin] + BLOCK // self.places.shape[1]
                end = max(begin + 1, int(np.searchsorted(ends, most, "right")) - 1)
                pairs = slice(ends[begin], ends[end])
                found = self._distances(part[query[pairs]], leaf[pairs])
                row, column = np.nonzero(found <= reach[query[pairs], None])
                whose, distance = query[pairs][row], found[row, column]
                place = self.places[leaf[pairs][row], column]
                order = np.lexsort((place, distance, whose))
                whose = whose[order]
                rank = np.arange(len(whose)) - np.searchsorted(whose, whose)
                best = rank < self.k
                places[at + whose[best], rank[best]] = place[order][best]
                distances[at + whose[best], rank[best]] = distance[order][best]
                begin = end
        return places, distances


def send(model: Neighbours, spark: SparkSession, k: int) -> Broadcast:
    """The labelled rows as every task needs them to find the ``k`` nearest."""
    return spark.sparkContext.broadcast((Boxes(model.points, k), model.labels))


def vote_shares(sent: Broadcast, cols: list[str], n_labels: int) -> Column:
    """Share of the nearest labelled rows with each label, as a column of the queries."""

    @F.pandas_udf("array<double>")
    def shares(rows: pd.DataFrame) -> pd.Series:
        """For each query the share of its neighbours that carry each label."""
        boxes, labels = sent.value
        found = labels[boxes.search(rows.to_numpy(float))[0]]
        return pd.Series(list(np.stack([(found == i).mean(axis=1) for i in range(n_labels)], axis=1)))

    return shares(F.struct(*[F.col(c).cast("double").alias(c) for c in cols]))


def knn_classify(train: DataFrame, query: DataFrame, cols: list[str], k: int = 5,
                 label: str = "label", key: str = "pdt_id") -> DataFrame:
    """``query`` with the label most of its k nearest training rows carry, ties to the smaller.

    ``votes`` counts those rows and ``probabilities`` has the share of every label 0..max label.
    With fewer than k training rows all of them vote.
    """
    model = Neighbours.fit(train, cols, label, key)
    sent, n_labels = send(model, query.sparkSession, k), int(model.labels.max(initial=0)) + 1
    voters, best = min(k, len(model.keys)), F.array_max("probabilities")
    return (query.withColumn("probabilities", vote_shares(sent, cols, n_labels))
            .withColumn("prediction", (F.array_position("probabilities", best) - 1).cast("int"))
            .withColumn("votes", F.round(best * voters).cast("int"))
            .withColumn("probability", best))


#: The index combines so many projections into one bucket, and does so so many times.
PROJECTIONS, TABLES = 3, 6
#: Labelled rows that share a bucket with one of them, on average, at most.
BUCKET = 48
#: Buckets are doubled in width so many times for queries that lack neighbours; then these are
#: compared with all rows.
DOUBLINGS = 16


def _buckets(cols: list[str], width: float, table: int, seed: int) -> Column:
    """The bucket of a row: where it falls on some random lines cut into pieces of ``width``."""
    draw = random.Random(f"{seed}:{table}")
    pieces = []
    for _ in range(PROJECTIONS):
        place = F.lit(draw.random() * width)
        for c in cols:
            place = place + F.col(c).cast("double") * F.lit(draw.gauss(0, 1))
        pieces.append(F.floor(place / F.lit(width)))
    return F.xxhash64(F.lit(table), *pieces)


def index_width(rows: DataFrame, cols: list[str], seed: int = 7, bucket: int = BUCKET) -> float:
    """The largest of the widths 4, 2, 1, ... whose buckets hold few enough of all ``rows``.

    Buckets so keep their size as the rows grow in number. Counted for several widths at a time.
    """
    width = 4.0
    while width > 1e-9:
        widths = [width / 2 ** i for i in range(6)]
        sizes = (rows.select(F.posexplode(F.array(*[_buckets(cols, w, 0, seed) for w in widths])))
                 .groupBy("pos", "col").count().groupBy("pos")
                 .agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("mean")))
        mean = {r["pos"]: r["mean"] for r in sizes.collect()}
        for i, w in enumerate(widths):
            if mean.get(i, 0) <= bucket:
                return w
        width = widths[-1] / 2
    return width


def approx_nearest_neighbours(train: DataFrame, query: DataFrame, cols: list[str], k: int = 5,
                              key: str = "pdt_id", seed: int = 7) -> DataFrame:
    """(q, n, dist, rank): k near training rows for each query, found among all of them.

    Rows that share a bucket in any of the index's tables are compared. Of identical training rows
    the k with the smallest keys are indexed, since no others can be chosen. Queries that meet
    fewer than k rows keep them and look for more in wider buckets, until they have k or all.
    """
    same = Window.partitionBy(*cols).orderBy(key)
    rows = (train.select(key, *cols).withColumn("__r", F.row_number().over(same))
            .filter(F.col("__r") <= k).drop("__r"))
    width = index_width(rows, cols, seed)

    wanted = rows.limit(k).count()

    def indexed(df: DataFrame, name: str, doublings: int) -> DataFrame:
        tables = (F.array(*[_buckets(cols, width * 2 ** doublings, t, seed) for t in range(TABLES)])
                  if doublings < DOUBLINGS else F.array(F.lit(0)))
        point = F.array(*[F.col(c).cast("double") for c in cols])
        return df.select(F.col(key).alias(name), point.alias(f"{name}_at"),
                         F.explode(tables).alias("bucket"))

    gap = F.sqrt(F.aggregate(F.zip_with("q_at", "n_at", lambda a, b: (a - b) * (a - b)),
                             F.lit(0.0), lambda total, x: total + x))
    near = Window.partitionBy("q").orderBy("dist", "n")
    checkpoint_dir(query.sparkSession)
    left, kept, done = query.select(key, *cols), None, []
    for doublings in range(DOUBLINGS + 1):
        # merged, since the index is several times larger than Spark takes its rows to be
        met = (indexed(left, "q", doublings).join(indexed(rows, "n", doublings).hint("merge"), "bucket")
               .select("q", "n", gap.alias("dist")))
        found = ((met.unionByName(kept) if kept else met).distinct()
                 .withColumn("rank", F.row_number().over(near)).filter(F.col("rank") <= k).checkpoint())
        full = found.filter(F.col("rank") == wanted).select("q")
        done.append(found.join(full, "q", "left_semi"))
        kept = found.join(full, "q", "left_anti").drop("rank")
        left = left.join(full.withColumnRenamed("q", key), key, "left_anti").checkpoint()
        if not wanted or left.isEmpty():
            break
    return reduce(DataFrame.unionByName, done)


def vote(neighbours: DataFrame, train: DataFrame, query: DataFrame, k: int, label: str = "label",
         key: str = "pdt_id") -> DataFrame:
    """Equal vote of the found neighbours: prediction, votes and probability votes / k."""
    labels = train.select(F.col(key).alias("n"), F.col(label).alias("__label"))
    votes = neighbours.join(labels, "n").groupBy("q", "__label").agg(F.count("*").alias("votes"))
    best = votes.groupBy("q").agg(F.max_by(F.struct("__label", "votes"),
                                           F.struct("votes", -F.col("__label"))).alias("b"))
    out = best.select(F.col("q").alias(key), F.col("b.__label").alias("prediction"),
                      F.col("b.votes").cast("int").alias("votes"),
                      (F.col("b.votes") / F.lit(float(k))).alias("probability"))
    return query.select(key, label).join(out, key)
