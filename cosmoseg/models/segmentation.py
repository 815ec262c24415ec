"""Product segments by k-means over the nine features.

Spark's k-means (k-means|| seeding) runs from several seeds at once and the start with the
lowest within-cluster cost is kept. Its centres are then refined by Lloyd steps written as
DataFrame jobs until every row's nearest centre is the mean of its own cluster, so the
result is a fixed point. Clusters are numbered by ascending mean price.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosmoseg.functions import FEATURE_COLUMNS
from cosmoseg.operators.features import MinMaxScaler
from cosmoseg.session import right_sized

#: Rows near a border that k-means takes several steps with at once: at most so many, and at
#: most this share of all.
NEAR_ROWS, NEAR_SHARE = 100_000, 0.1
#: The distances that centres may move meanwhile are chosen from these.
REACHES = 2.0 ** np.arange(-40, 60, 0.25)

def _sq_dist(cols: list[str], centre: list[float]) -> Column:
    expr = F.lit(0.0)
    for c, v in zip(cols, centre):
        d = F.col(c).cast("double") - F.lit(float(v))
        expr = expr + d * d
    return expr


def nearest_centre(cols: list[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre (first on ties), as a Spark expression."""
    dists = F.array(*[_sq_dist(cols, c) for c in centres])
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, a row for each centre; added up in the order of ``nearest_centre``."""
    total = np.zeros((len(centres), len(points)))
    for x, at in zip(points.T, centres.T):
        total += (x - at[:, None]) ** 2
    return total


def _totals(points: np.ndarray, copies: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """For each cluster the number of rows and the sum of every column."""
    return np.stack([np.bincount(own, copies * x, k) for x in (np.ones(len(points)), *points.T)], axis=1)


def step_over_all_rows(df: DataFrame, cols: list[str], centres: np.ndarray,
                       previous: np.ndarray) -> tuple[np.ndarray, int, float]:
    """Clusters' ``_totals``, how many rows weren't in the same cluster of ``previous``, and a reach.

    While no centre moves as far as the reach, only few rows can change cluster: ``near_rows``.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, moved, slack = np.zeros((len(centres), 1 + len(cols))), 0, np.zeros(len(REACHES) + 1, int)
        for batch in batches:
            points = batch.to_numpy(float)
            squares = _squares(points, centres)
            own = squares.argmin(axis=0)
            totals += _totals(points, np.ones(len(points)), own, len(centres))
            moved += int((own != _squares(points, previous).argmin(axis=0)).sum())
            slack += np.bincount(np.searchsorted(REACHES, _slack(squares), "right"), minlength=len(slack))
        yield pd.DataFrame({"totals": [totals.ravel()], "moved": [moved], "slack": [slack]})

    parts = df.select(*cols).mapInPandas(add_up, "totals array<double>, moved long, slack array<long>").collect()
    totals = np.sum([r["totals"] for r in parts], axis=0).reshape(len(centres), -1)
    within = np.cumsum(np.sum([r["slack"] for r in parts], axis=0))[:-1]  # rows below each reach
    few = np.flatnonzero(within <= min(NEAR_ROWS, NEAR_SHARE * totals[:, 0].sum()))
    return totals, sum(r["moved"] for r in parts), float(REACHES[few[-1]]) if len(few) else 0.0


def _slack(squares: np.ndarray) -> np.ndarray:
    """How far all centres may move, each in any direction, before a row can change cluster."""
    if len(squares) < 2:
        return np.full(squares.shape[1], np.inf)
    nearest = np.sqrt(np.partition(squares, 1, axis=0)[:2])
    return (nearest[1] - nearest[0]) / 2


def near_rows(df: DataFrame, cols: list[str], centres: np.ndarray, reach: float) -> np.ndarray:
    """The rows that can change cluster when centres move by less than ``reach``."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[_slack(_squares(batch.to_numpy(float), centres)) < reach]

    rows = df.select(*[F.col(c).cast("double") for c in cols])
    return rows.mapInPandas(keep, rows.schema).toPandas().to_numpy(float)


def steps_of_near_rows(points: np.ndarray, start: np.ndarray, totals: np.ndarray, reach: float) -> np.ndarray:
    """The centres after as many Lloyd steps as ``points`` alone decide.

    ``totals`` are those of all rows assigned to the centres ``start``. Every row that is not among
    the points keeps its cluster while each centre is within ``reach`` of its start.
    """
    once, k = np.ones(len(points)), len(start)
    own = _squares(points, start).argmin(axis=0)
    others = totals - _totals(points, once, own, k)
    centres = totals[:, 1:] / totals[:, :1]
    while np.sqrt(((centres - start) ** 2).sum(axis=1)).max() < reach:
        before, own = own, _squares(points, centres).argmin(axis=0)
        totals = others + _totals(points, once, own, k)
        if (own == before).all() or not totals[:, 0].all():
            break
        centres = totals[:, 1:] / totals[:, :1]
    return centres


def lloyd_fixed_point(df: DataFrame, cols: list[str], centres: list[list[float]],
                      max_steps: int = 10_000) -> tuple[DataFrame, list[list[float]]]:
    """Moves centres to cluster means until no row changes cluster.

    A step over all rows assigns them to the current centres, averages every cluster and counts
    the rows whose cluster differs from the previous step's. When none differs, the centres are
    the means of their own clusters and every row is at its nearest centre. Emptied clusters
    restart at the distinct rows farthest from their own centres.

    The more rows there are, the more steps it takes until the last one rests, while the centres
    hardly move. Once they move little, the next steps are therefore taken with the rows near a
    border between clusters alone, at most ``NEAR_ROWS``; no other can change meanwhile. Only
    those and sums for each partition reach the driver. Raises an error if the steps don't suffice.
    """
    now, previous = np.array(centres, float), None
    for _ in range(max_steps):
        totals, moved, reach = step_over_all_rows(df, cols, now, now if previous is None else previous)
        empty, far = np.flatnonzero(totals[:, 0] == 0), []
        if len(empty):
            distance = F.array_min(F.array(*[_sq_dist(cols, c) for c in now.tolist()]))
            far = (df.select(*cols, distance.alias("__d")).filter("__d > 0").distinct()
                   .orderBy(F.desc("__d"), *cols).limit(len(empty)).collect())
        if previous is not None and not far and not moved:
            return df.withColumn("__c", nearest_centre(cols, now.tolist())), now.tolist()
        means = np.where(totals[:, :1] > 0, totals[:, 1:] / np.maximum(totals[:, :1], 1), now)
        for j, row in zip(empty, far):
            means[j] = [float(row[c]) for c in cols]
        if moved and not len(empty) and np.sqrt(((means - now) ** 2).sum(axis=1)).max() < reach / 2:
            # the next two steps over all rows confirm the result
            now, previous = steps_of_near_rows(near_rows(df, cols, now, reach), now, totals, reach), None
        else:
            now, previous = means, now
    raise RuntimeError(f"k-means has not settled after {max_steps} steps")


def kmeans_segments(features: DataFrame, k: int = 5, n_init: int = 10, seed: int = 1,
                    scale: bool = False, cols: list[str] = FEATURE_COLUMNS,
                    max_iter: int = 20, parallel: int = 10) -> DataFrame:
    """Every feature row with ``cluster`` 0..k-1, numbered by ascending mean price.

    The ``n_init`` starts are independent Spark jobs and run concurrently; only the k
    centres of each reach the driver. With ``scale`` the distances are taken on min-max scaled features (fitted on all
    rows); the output keeps the unscaled values.
    """
    space = features.withColumn("__row", F.struct(*features.columns))
    if scale:
        space = MinMaxScaler.fit(features, cols).transform(space)
    vec = right_sized(VectorAssembler(inputCols=cols, outputCol="__v").transform(space).select(
        "pdt_id", *cols, "__v", "__row"))
    if vec.isEmpty():
        return features.withColumn("cluster", F.lit(None).cast("int"))
    if k == 1:
        return features.withColumn("cluster", F.lit(0))

    def fit(i: int):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=1e-4, featuresCol="__v",
                       initMode="k-means||").fit(vec)
        return model.summary.trainingCost, i, model

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, n_init))) as pool:
        fits = list(pool.map(fit, range(n_init)))
    _, _, best = min(fits, key=lambda t: (t[0], t[1]))
    centres = [list(map(float, c)) for c in best.clusterCenters()]
    while len(centres) < k:
        centres.append(centres[-1])
    assigned, centres = lloyd_fixed_point(vec.drop("__v"), cols, centres)
    prices = assigned.groupBy("__c").agg(F.avg("__row.price").alias("p")).collect()
    vec.unpersist()
    order = sorted(prices, key=lambda r: (r["p"], r["__c"]))
    renumber = F.create_map(*[x for new, r in enumerate(order)
                              for x in (F.lit(r["__c"]), F.lit(new))])
    return assigned.select("__row.*", renumber[F.col("__c")].cast("int").alias("cluster"))


def cluster_profile(segments: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Size and feature means of each segment (the skin-type means are shares)."""
    return segments.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("products"), *[F.avg(c).alias(c) for c in cols])


def separation(segments: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> tuple[int, float, float | None]:
    """(clusters, cost, silhouette) of clustered rows, without comparing rows with each other.

    ``cost`` sums the squared distances to the mean of each row's cluster. The silhouette of a row
    compares its mean squared distance to the other rows of its cluster with that to the rows of
    the nearest other cluster. The mean squared distance from a point to a cluster is that to the
    cluster's mean plus the cluster's own variance, so three passes over the rows suffice: means,
    variances, silhouettes. None with fewer than two clusters.
    """
    means = segments.filter("cluster is not null").groupBy("cluster").agg(
        F.count("*").alias("n"), *[F.avg(c).alias(c) for c in cols]).orderBy("cluster").collect()
    if not means:
        return 0, 0.0, None
    centres, sizes = [[r[c] for c in cols] for r in means], [r["n"] for r in means]
    place = F.array_position(F.array(*[F.lit(r["cluster"]) for r in means]), F.col("cluster")).cast("int")
    distances = F.array(*[_sq_dist(cols, c) for c in centres])
    rows = segments.select(place.alias("own"), distances.alias("d"))
    within = {r["own"]: r["cost"] for r in rows.groupBy("own").agg(
        F.sum(F.element_at("d", F.col("own"))).alias("cost")).collect()}
    cost = sum(within.values())
    if len(means) < 2:
        return len(means), cost, None

    variances = F.array(*[F.lit(within[k + 1] / n) for k, n in enumerate(sizes)])
    size = F.element_at(F.array(*[F.lit(n) for n in sizes]), F.col("own"))
    apart = F.zip_with("d", variances, lambda d, v: d + v)
    own = F.element_at("apart", F.col("own")) * size / (size - 1)
    other = F.array_min(F.transform("apart", lambda x, k: F.when(k + 1 != F.col("own"), x)))
    scored = rows.withColumn("apart", apart).select(
        F.when(size > 1, own).alias("a"), other.alias("b")).select(
        F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0)).alias("s"))
    return len(means), cost, scored.agg(F.avg("s")).first()[0]


def with_one_more(segments: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """``segments`` clustered anew with one more cluster, at no higher cost.

    The new cluster starts at the row farthest from the mean of its cluster; the others start at
    their means.
    """
    means = segments.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).orderBy("cluster").collect()
    centres = [[float(r[c]) for c in cols] for r in means]
    distance = F.array_min(F.array(*[_sq_dist(cols, c) for c in centres]))
    far = segments.orderBy(distance.desc(), *cols).select(*cols).first()
    settled, _ = lloyd_fixed_point(segments.drop("cluster"), cols, [*centres, list(map(float, far))])
    return settled.withColumnRenamed("__c", "cluster")
