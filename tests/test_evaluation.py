"""Judging the recommender, against comparisons of all pairs."""

import numpy as np
import pytest

from cosmoseg.functions import FEATURE_COLUMNS
from cosmoseg.models import segmentation
from cosmoseg.operators import profiles as prof
from cosmoseg.operators import wishes
from cosmoseg.plans import catalog, evaluation, models, shoppers
from cosmoseg.plans.features import load_frames
from cosmoseg.sources.store import TableStore
from tests.conftest import data_dir, duck


def brute_silhouette(x, cluster):
    d = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    scores = []
    for i, c in enumerate(cluster):
        own = cluster == c
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, cluster == o].mean() for o in set(cluster) - {c})
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.mean(scores)


def test_segment_counts(spark):
    path = data_dir("sf0.001")
    got = {r.k: r for r in evaluation.compare_segment_counts(spark, path, most=6, n_init=2).collect()}
    assert list(got) == list(range(1, 7)) and got[1].silhouette is None
    assert all(got[k + 1].cost <= got[k].cost for k in range(1, 6))
    five = segmentation.kmeans_segments(load_frames(spark, path).features, n_init=2).toPandas()
    x = five[FEATURE_COLUMNS].to_numpy(float)
    assert got[5].clusters == 5
    assert got[5].silhouette == pytest.approx(brute_silhouette(x, five.cluster.to_numpy()))
    means = five.groupby("cluster")[FEATURE_COLUMNS].transform("mean").to_numpy(float)
    assert got[5].cost == pytest.approx(((x - means) ** 2).sum())


def test_silhouette_of_lone_equal_and_no_rows(spark):
    rows = [(0, 1.0), (0, 1.0), (1, 1.0), (2, 5.0), (3, 7.0), (3, 9.0)]
    df = spark.createDataFrame(rows, "cluster int, price double")
    cluster, x = (np.array(c) for c in zip(*rows))
    clusters, cost, silhouette = segmentation.separation(df, ["price"])
    assert (clusters, cost) == (4, 2.0)
    assert silhouette == pytest.approx(brute_silhouette(x[:, None], cluster))
    assert segmentation.separation(df.limit(0), ["price"]) == (0, 0.0, None)
    more = segmentation.with_one_more(df.filter("cluster != 2").withColumn("cluster", df.cluster % 3), ["price"])
    assert segmentation.separation(more, ["price"])[0] == 3


def test_recommendations_against_all_pairs(spark, tmp_path):
    path, store = data_dir("sf0.001"), TableStore(spark, str(tmp_path / "store"))
    got = {r.wish: r for r in evaluation.evaluate_recommendations(spark, path, n_init=2, store=store).collect()}
    recs = store.scan_table("recommendations").toPandas()
    products = store.scan_table("segments").toPandas()
    valid, _ = prof.split_profiles(spark.read.parquet(path + "/profiles.parquet"))
    asked = prof.latest_valid(valid).toPandas()
    con = duck(path)
    con.register("recs", recs)
    con.register("segments", products)
    con.register("asked", asked)
    fits = [f"p.{c} >= s.{c}" for c in ["spreadability", "irritation", "stickiness", "scent"]]
    fits += ["p.price <= s.price", " OR ".join(f"(s.skin_type = '{x}' AND p.skintype_{x} = 1)" for x in "abcd")]
    fits.append(" AND ".join(f"({f})" for f in fits))
    for wish, fit in zip(wishes.WISHES, fits, strict=True):
        n, met = con.execute(f"""SELECT count(*), count(*) FILTER (WHERE {fit}) FROM recs r
            JOIN asked s USING (user_id) JOIN segments p ON p.pdt_id = r.pdt_id""").fetchone()
        pairs, chance = con.execute(f"""SELECT count(*), count(*) FILTER (WHERE {fit}) FROM asked s, segments p
            WHERE s.user_id IN (SELECT user_id FROM recs)""").fetchone()
        assert tuple(got[wish])[1:] == (n, met, pytest.approx(met / n), pytest.approx(chance / pairs)), wish
    matches = sum(r.matches for r in shoppers.filter_match_counts(spark, path).collect())
    assert got["all"].random_share == pytest.approx(matches / (len(recs) * len(products)))


def test_no_recommendations(spark):
    products = load_frames(spark, data_dir("sf0.001")).features
    valid, _ = prof.split_profiles(spark.read.parquet(data_dir("sf0.001") + "/profiles.parquet"))
    none = spark.createDataFrame([], "user_id bigint, pdt_id string")
    got = wishes.wish_report(none, prof.latest_valid(valid), products).collect()
    assert [tuple(r) for r in got] == [(w, 0, 0, None, None) for w in wishes.WISHES]


def test_exposure_of_channels(spark, tmp_path):
    path, store = data_dir("sf0.001"), TableStore(spark, str(tmp_path / "store"))
    got = {r.channel: r for r in evaluation.compare_exposure(spark, path, n_init=2, store=store).collect()}
    cards = catalog.ingest_listings(spark, path, store).toPandas()
    recs = store.scan_table("recommendations").toPandas()
    for channel, ids in {"first_page": cards[cards.page_no == 1].pdt_id, "all_pages": cards.pdt_id,
                         "recommendations": recs.pdt_id}.items():
        top = ids.value_counts().head(5).sum() / len(ids)
        assert tuple(got[channel])[1:] == (len(ids), ids.nunique(), pytest.approx(top))
    shown = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", "2")], "channel string, pdt_id string")
    assert sorted(map(tuple, evaluation.exposure(shown, ["a", "b"]).collect())) == [
        ("a", 3, 2, 1.0), ("b", 0, 0, None)]
