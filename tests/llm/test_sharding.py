"""Shards against the rules they promise."""

from collections import Counter

import pytest

from cosmoseg.llm import sharding
from tests.conftest import data_dir


def mixture(rows, shards):
    """Checks sizes, slots and every source's share; rows are (source, shard, slot)."""
    total = Counter(r[1] for r in rows)
    assert max(total.values()) - min(total[k] for k in range(shards)) <= 1
    for k in range(shards):
        assert sorted(r[2] for r in rows if r[1] == k) == list(range(total[k]))
    held = Counter((r[0], r[1]) for r in rows)
    for source, n in Counter(r[0] for r in rows).items():
        assert all(abs(held[source, k] - n / shards) <= 3 for k in range(shards)), source


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_documents_are_dealt_in_proportion(spark, folder):
    docs = spark.read.parquet(data_dir(folder) + "/documents.parquet")
    got = sharding.sharded_documents(spark, data_dir(folder)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in docs.collect())
    mixture([(r.source, r.shard, r.slot) for r in got], 16)


def test_a_large_source_small_ones_nulls_and_copies(spark):
    rows = [(k, "many" if k % 3 else None if k % 50 else f"one {k}", "x", k) for k in range(700)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, source string, text string, slot int")
    got = sharding.shard(docs, 7)
    assert got.columns == ["doc_id", "source", "text", "shard", "slot"]
    found = got.collect()
    assert Counter(r[:2] for r in found) == Counter(r[:2] for r in rows + rows[:20])
    mixture([(r.source, r.shard, r.slot) for r in found], 7)
    again = sharding.shard(docs.repartition(5), 7).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_few_or_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, source string, text string")
    assert [tuple(r) for r in sharding.shard(docs).collect()] == [(1, None, None, 0, 0)]
    assert sharding.shard(docs.limit(0)).collect() == []


def test_written_shards_read_back_in_order(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"s{k % 3}", f"text {k}") for k in range(100)],
                                 "doc_id long, source string, text string")
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    want = sharding.shard(docs, 4).select("doc_id", "text", "shard", "slot").collect()
    got = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text", "shard", "slot").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
