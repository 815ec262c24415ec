"""Jobs that judge the recommender: its number of segments, its recommendations, their exposure."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosmoseg.models import segmentation
from cosmoseg.operators import profiles as prof
from cosmoseg.operators import wishes
from cosmoseg.plans import models
from cosmoseg.plans.features import load_frames
from cosmoseg.session import right_sized
from cosmoseg.sources import pages
from cosmoseg.sources.inputs import read_table
from cosmoseg.sources.store import TableStore

#: Segment counts that are clustered at the same time, each from several starts.
TOGETHER = 3


def compare_segment_counts(spark: SparkSession, data_dir: str, most: int = 10, n_init: int = 10) -> DataFrame:
    """Cost and silhouette of the products in 1 to ``most`` segments, to judge the usual five.

    Each count is clustered on its own, as ``segment_products`` does. If that happens to end at a
    higher cost than one segment less, the smaller clustering is refined instead.
    """
    features = right_sized(load_frames(spark, data_dir).features)

    def clustered(k: int) -> tuple[DataFrame, tuple]:
        segments = right_sized(segmentation.kmeans_segments(features, k=k, n_init=n_init))
        return segments, segmentation.separation(segments)

    with ThreadPoolExecutor(TOGETHER) as pool:
        found = list(pool.map(clustered, range(1, most + 1)))
    for k in range(1, most):
        if found[k][1][1] > found[k - 1][1][1]:
            segments = segmentation.with_one_more(found[k - 1][0])
            found[k] = segments, segmentation.separation(segments)
    for segments, _ in found:
        segments.unpersist()
    features.unpersist()
    return spark.createDataFrame([(k, *scores) for k, (_, scores) in enumerate(found, 1)],
                                 "k int, clusters int, cost double, silhouette double")


def evaluate_recommendations(spark: SparkSession, data_dir: str, seed: int = 1, n_init: int = 10,
                             store: TableStore | None = None) -> DataFrame:
    """How often recommended products meet each wish of their shopper, and how often any would."""
    products, recommended = models.segments_and_recommendations(spark, data_dir, seed, n_init, store)
    valid, _ = prof.split_profiles(read_table(spark, data_dir, "profiles"))
    return wishes.wish_report(recommended, prof.latest_valid(valid), products)


def exposure(shown: DataFrame, channels: list[str], top: int = 5) -> DataFrame:
    """(channel, impressions, products, top5_share) for each of ``channels``, from (channel, pdt_id).

    The share is that of the ``top`` most shown products; null where nothing was shown. Each task
    passes on no more than its own ``top`` candidates of a channel.
    """
    counts = shown.groupBy("channel", "pdt_id").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("channel").orderBy(F.desc("n"), "pdt_id"))
    leading = (counts.withColumn("place", place).filter(F.col("place") <= top)
               .groupBy("channel").agg(F.sum("n").alias("leading")))
    totals = counts.groupBy("channel").agg(F.sum("n").alias("impressions"), F.count("*").alias("products"))
    names = shown.sparkSession.createDataFrame([(c,) for c in channels], "channel string")
    return names.join(totals, "channel", "left").join(leading, "channel", "left").select(
        "channel", F.coalesce("impressions", F.lit(0)).alias("impressions"),
        F.coalesce("products", F.lit(0)).alias("products"),
        (F.col("leading") / F.col("impressions")).alias("top5_share"))


def compare_exposure(spark: SparkSession, data_dir: str, seed: int = 1, n_init: int = 10,
                     store: TableStore | None = None) -> DataFrame:
    """Whether recommendations spread over more products than the cards of listing pages."""
    cards = pages.listing_cards(read_table(spark, data_dir, "listing_pages"))
    channels = F.when(F.col("page_no") == 1, F.array(F.lit("first_page"), F.lit("all_pages"))).otherwise(
        F.array(F.lit("all_pages")))
    recommended = models.recommend_products(spark, data_dir, seed, n_init, store)
    return exposure(cards.select(F.explode(channels).alias("channel"), "pdt_id").union(
        recommended.select(F.lit("recommendations"), "pdt_id")),
        ["first_page", "all_pages", "recommendations"])
