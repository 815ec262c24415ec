from cosmoseg.operators import profiles as prof


def test_latest_valid_answer_and_reasons(spark):
    # Made-up survey submissions covering each validation rule.
    t1, t2, t3 = ("timestamp'2026-05-01 10:00:00'", "timestamp'2026-05-02 10:00:00'",
                  "timestamp'2026-05-03 10:00:00'")
    df = spark.sql(f"""SELECT * FROM VALUES
        (1, 200, 100, 100, 100, 30000.0, ' A', {t1}),
        (1, 150, 100, 100, 100, 30000.0, 'b', {t2}),
        (1, 150, 100, 100, 100, -5.0, 'b', {t3}),
        (2, 10, 10, 10, 10, 5000.0, 'c', {t1}),
        (2, 10, 10, 10, 10, 5000.0, 'c', {t1}),
        (3, 250, 10, 10, 10, 5000.0, 'a', {t1}),
        (4, 10, NULL, 10, 10, 5000.0, 'a', {t1}),
        (5, 10, 10, 10, 10, 5000.0, 'e', {t1}),
        (6, 20, 10, 10, 10, 5000.0, 'd', {t2}),
        (6, 10, 10, 10, 10, 5000.0, 'd', {t2})
        AS t(user_id, spreadability, irritation, stickiness, scent, price, skin_type,
             answered_at)""").selectExpr(
        "CAST(user_id AS BIGINT) user_id", "spreadability", "irritation", "stickiness", "scent",
        "price", "skin_type", "answered_at")
    valid, invalid = prof.split_profiles(df)
    latest = {r.user_id: r for r in prof.latest_valid(valid).collect()}
    assert set(latest) == {1, 2, 6}
    assert (latest[1].spreadability, latest[1].skin_type) == (150, "b")
    assert latest[6].spreadability == 10
    reasons = sorted((r.user_id, r.reason) for r in invalid.collect())
    assert reasons == [(1, "bad_budget"), (3, "score_out_of_range"), (4, "missing_answer"),
                       (5, "bad_skin_type")]
    enc = {r.user_id: tuple(r)[1:] for r in prof.encode_profiles(prof.latest_valid(valid)).collect()}
    assert enc[1] == (150, 100, 100, 100, 30000.0, 0, 1, 0, 0)
