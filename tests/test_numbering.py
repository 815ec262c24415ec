import datetime
import random

from cosmoseg.operators import numbering


def test_running_total_over_many_ranges(spark):
    # Made-up fetch rows; many share a timestamp so ties cross range bounds.
    rng = random.Random(5)
    base = datetime.datetime(2026, 6, 1)
    rows = [(i, base + datetime.timedelta(seconds=rng.randint(0, 300)), rng.randint(0, 90))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "fetch_id bigint, fetched_at timestamp, n int")
    one = {r.fetch_id: r.start for r in numbering.running_total(
        df, ["fetched_at", "fetch_id"], "n", "start").collect()}
    many = {r.fetch_id: r.start for r in numbering.running_total(
        df, ["fetched_at", "fetch_id"], "n", "start", rows_per_range=37).collect()}
    acc, want = 0, {}
    for fid, _, n in sorted(rows, key=lambda r: (r[1], r[0])):
        want[fid] = acc
        acc += n
    assert one == want and many == want
