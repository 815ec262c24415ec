import collections

from pyspark.sql import functions as F

from cosmoseg.operators import sampling


def _rows(spark, n, labels):
    # Made-up keyed rows with skewed label sizes.
    data = [(f"{i:05d}", labels[i % len(labels)]) for i in range(n)]
    return spark.createDataFrame(data, "pdt_id string, label int")


def test_quotas_largest_remainder():
    assert sampling.test_quotas({0: 10, 1: 7, 2: 3}, 0.2) == {0: 2, 1: 1, 2: 1}
    assert sampling.test_quotas({0: 15}, 0.2) == {0: 3}
    q = sampling.test_quotas({0: 3, 1: 3, 2: 3, 3: 1}, 0.2)
    assert sum(q.values()) == 2 and q == {0: 1, 1: 1, 2: 0, 3: 0}


def test_split_counts_and_partition_independence(spark):
    df = _rows(spark, 997, [0, 0, 0, 1, 1, 2, 3])
    a = {r.pdt_id: r.role for r in sampling.stratified_split(df, "label").collect()}
    b = {r.pdt_id: r.role for r in sampling.stratified_split(
        df.repartition(7).orderBy(F.rand(3)), "label").collect()}
    assert a == b
    counts = collections.Counter(r.label for r in df.collect())
    quota = sampling.test_quotas(dict(counts), 0.2)
    tested = collections.Counter(r.label for r in df.collect() if a[r.pdt_id] == "test")
    assert dict(tested) == {k: v for k, v in quota.items() if v}
    assert sum(tested.values()) == -(-997 * 2 // 10)


def test_split_with_many_hash_buckets(spark):
    df = _rows(spark, 500, [0, 1])
    hashed = df.withColumn("h", sampling.seeded_hash(1, "pdt_id"))
    small = {r.pdt_id: r.rank for r in sampling.hashed_rank(hashed, "label", "h", "pdt_id",
                                                             "rank", rows=10).collect()}
    large = {r.pdt_id: r.rank for r in sampling.hashed_rank(
        hashed, "label", "h", "pdt_id", "rank", rows=10 ** 12).collect()}
    assert small == large
    for label in (0, 1):
        ranks = sorted(v for k, v in small.items() if int(k) % 2 == label)
        assert ranks == list(range(250))


def test_random_pick_membership_and_uniformity(spark):
    members = spark.createDataFrame([(c, f"p{c}_{i}") for c in range(3) for i in range(5 + c)],
                                    "cluster int, pdt_id string")
    requests = spark.createDataFrame([(u, u % 4) for u in range(6000)],
                                     "user_id bigint, cluster int")
    drawn = sampling.random_pick(requests, members, seed=5).collect()
    assert len(drawn) == 4500  # cluster 3 has no members
    assert all(r.pdt_id.startswith(f"p{r.cluster}_") for r in drawn)
    again = {r.user_id: r.pdt_id for r in sampling.random_pick(
        requests.repartition(5), members.repartition(3), seed=5).collect()}
    assert again == {r.user_id: r.pdt_id for r in drawn}
    counts = collections.Counter(r.pdt_id for r in drawn if r.cluster == 0)
    assert len(counts) == 5 and min(counts.values()) > 200


def test_spread_picks_distinct_and_even(spark):
    members = spark.createDataFrame([(c, f"p{c}_{i}") for c in range(2) for i in range(3 + 4 * c)],
                                    "cluster int, pdt_id string")
    requests = spark.createDataFrame([(u, u % 2) for u in range(4000)],
                                     "user_id bigint, cluster int")
    rows = sampling.spread_picks(requests, members, 5, seed=3).collect()
    per_user = collections.defaultdict(list)
    for r in rows:
        assert r.pdt_id.startswith(f"p{r.cluster}_")
        per_user[r.user_id].append(r.pdt_id)
    assert all(len(v) == len(set(v)) == (3 if u % 2 == 0 else 5) for u, v in per_user.items())
    firsts = collections.Counter(r.pdt_id for r in rows if r.cluster == 1 and r.slot == 0)
    assert len(firsts) == 7 and min(firsts.values()) > 200
