from cosmoseg.operators import skew


def test_salted_join_equals_plain_join(spark):
    # Made-up rows: key 'hot' holds most of the big side and repeats on the small side.
    big = spark.createDataFrame([("hot", i % 7) for i in range(3000)] +
                                [(f"k{i}", i) for i in range(50)] + [("hot", 1)] * 5,
                                "key string, v int")
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c"), ("zz", "d")],
                                  "key string, w string")
    assert skew.hot_keys(big, "key", 0.01).collect()[0].key == "hot"
    got = sorted(tuple(r) for r in skew.salted_join(big, small, "key", 0.01, 400)
                 .select("key", "v", "w").collect())
    want = sorted(tuple(r) for r in big.join(small, "key").select("key", "v", "w").collect())
    assert got == want and len(got) == 2 * 3005 + 1


def test_a_key_with_half_of_the_rows_fills_tasks_of_bounded_size(spark):
    # Made-up rows: one key holds half of them, and ten times as many in the second input.
    for n in (2_000, 20_000):
        big = spark.range(n).selectExpr("if(id % 2 = 0, 'hot', concat('k', id)) AS key", "id AS v")
        small = spark.createDataFrame([("hot", "a"), ("k1", "b")], "key string, w string")
        rows, copies = skew.salted(big, small, "key", 0.01, rows_per_task=500)
        sizes = [r["count"] for r in rows.filter("key = 'hot'").groupBy("__salt").count().collect()]
        assert len(sizes) == n // 1000 and max(sizes) <= 1.2 * 500
        assert copies.filter("key = 'hot'").count() == len(sizes) and copies.filter("key = 'k1'").count() == 1
