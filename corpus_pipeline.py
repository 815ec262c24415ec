"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Every stage takes all documents that the one before it kept, whole, as ``docs`` and returns them
with the columns of ``documents``; the last returns the packed pieces. A stage that finds nothing
to do, or an empty table, returns what it got.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoseg.llm import contamination, packing, repeats, simhash, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out the documents that a model trained on the labelled ones finds toxic."""
    model = toxicity.train(docs, tables.read(spark, folder, "labels"))
    scored = toxicity.score(docs, model, "toxicity__score")
    return scored.filter(F.col("toxicity__score") < toxicity.THRESHOLD).drop("toxicity__score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes passages that repeat an earlier document's, and documents left without text."""
    left = repeats.drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out the documents that hold benchmark passages."""
    return contamination.remove_contaminated(docs, tables.read(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.packed_documents(spark, folder, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``, each result written before the next stage reads it.

    The results of all stages stay in the checkpoint folder; what a stage wrote on its way goes.
    """
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.only_result(partial(stage, spark, docs, folder), name.replace(" ", "-"))
    return docs
