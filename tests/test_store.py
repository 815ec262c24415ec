from cosmoseg.sources.store import TableStore


def test_replace_keeps_versions_and_reads_newest(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.latest_version("t") is None and not store.exists("t")
    store.replace_table(spark.createDataFrame([(1,)], "x int"), "t")
    first = store.latest_version("t")
    got = store.replace_table(spark.createDataFrame([(2,), (3,)], "x int"), "t")
    assert sorted(r.x for r in got.collect()) == [2, 3]
    assert store.latest_version("t") != first
    assert sorted(r.x for r in spark.read.parquet(first).collect()) == [1]


def test_keyed_append_skips_stored_fetches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "fetch_id bigint, v string")
    store.append_rows(rows, "log", skip_done_on="fetch_id")
    store.append_rows(rows.union(spark.createDataFrame([(3, "d")], rows.schema)), "log",
                      skip_done_on="fetch_id")
    assert sorted(tuple(r) for r in store.scan_table("log").collect()) == [
        (1, "a"), (1, "b"), (2, "c"), (3, "d")]
