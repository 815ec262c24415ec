import pytest

from cosmoseg.plans import features, reports, shoppers
from tests.conftest import assert_same_rows, data_dir, duck

FEATURE_JOBS = ["clean_review_rows", "weighted_scores", "pivot_scores", "mean_price",
                "complete_products", "one_hot_skin_type", "build_features", "join_reviews",
                "profile_columns", "preview_features", "incomplete_products", "minmax_scale"]
REPORT_JOBS = ["validate_listing_rows", "validate_review_rows", "duplicate_listing_report",
               "unknown_responses", "percent_sum_check", "question_response_summary",
               "price_history", "misfiled_products"]
SHOPPER_JOBS = ["clean_profiles", "encode_profiles", "filter_match_counts",
                "relax_filter"]


def _check(spark, module, name, folder):
    path = data_dir(folder)
    expected = duck(path).execute(getattr(module, name.upper() + "_SQL")).df()
    assert_same_rows(getattr(module, name)(spark, path), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", FEATURE_JOBS)
def test_feature_jobs_match_sql(spark, name, folder):
    _check(spark, features, name, folder)


def test_features_read_the_reviews_once(spark):
    plan = features.load_frames(spark, data_dir("sf0.001")).features._jdf.queryExecution()
    assert plan.optimizedPlan().toString().count("Relation [") == 2  # products and reviews


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_match_sql(spark, name, folder):
    _check(spark, reports, name, folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SHOPPER_JOBS)
def test_shopper_jobs_match_sql(spark, name, folder):
    _check(spark, shoppers, name, folder)


def _golden(spark):
    # Made-up product and review rows: repeated ids, an unknown answer, 0% answers,
    # a make-up question and a review of an unlisted product.
    ts = "timestamp'2026-05-01 00:00:00'"
    products = spark.sql(f"""SELECT * FROM VALUES
        ('101', 'A', 'B', 30000, 1, {ts}), ('102', 'A', 'B', 12000, 1, {ts}),
        ('103', 'A', 'B', 9000, 0, {ts}), ('104', 'A', 'B', 20000, 1, {ts}),
        ('105', 'A', 'B', 10000, 1, {ts}), ('105', 'A', 'B', 15000, 1, {ts})
        AS t(pdt_id, product_name, brand_name, price, review_num, crawled_at)""")
    answers = [
        ("101", "발림성은 어떤가요?", [("좋음", 70), ("보통", 30), ("좋지않음", 0)]),
        ("101", "피부타입이 어떻게 되세요?", [("건성", 0), ("지성", 40), ("복합성", 60)]),
        ("101", "자극도는 어느 정도인가요?", [("순함", 0), ("적당함", 80), ("자극적임", 20)]),
        ("101", "끈적임은 어떤가요?", [("심함", 10), ("없음", 90)]),
        ("101", "향은 어떤가요?", [("좋음", 100)]),
        ("101", "발색력은 어떤가요?", [("좋음", 100)]),
        ("102", "발림성은 어떤가요?", [("좋음", 100)]),
        ("102", "피부타입이 어떻게 되세요?", [("건성", 100)]),
        ("102", "자극도는 어느 정도인가요?", [("순함", 100)]),
        ("102", "끈적임은 어떤가요?", [("없음", 100)]),
        ("104", "피부타입이 어떻게 되세요?", [("건성", 100)]),
        ("104", "자극도는 어느 정도인가요?", [("순함", 100)]),
        ("104", "끈적임은 어떤가요?", [("없음", 100)]),
        ("104", "향은 어떤가요?", [("좋음", 100)]),
        ("105", "발림성은 어떤가요?", [("모름", 20), ("보통", 80)]),
        ("105", "피부타입이 어떻게 되세요?", [("민감성", 100)]),
        ("105", "자극도는 어느 정도인가요?", [("순함", 50), ("적당함", 50)]),
        ("105", "끈적임은 어떤가요?", [("적당함", 100)]),
        ("105", "향은 어떤가요?", [("좋지않음", 100)]),
        ("999", "발림성은 어떤가요?", [("좋음", 100)]),
    ]
    rows, pos = [], {}
    for pid, q, opts in answers:
        for text, pct in opts:
            p = pos.get(pid, 0)
            pos[pid] = p + 1
            rows.append((pid, q, text, float(pct), p))
    from pyspark.sql import functions as F

    reviews = spark.createDataFrame(
        rows, "pdt_id string, review_detailquestion string, response string, "
              "response_percent double, response_pos int").withColumn(
        "crawled_at", F.lit(
            "2026-05-02 00:00:00").cast("timestamp"))
    return products, reviews


@pytest.mark.parametrize("agg,expected", [
    ("first", {("101", 140, 80, 0, 200, 30000.0, 0, 1, 0, 0),
               ("105", 80, 100, 100, 0, 12500.0, 0, 0, 0, 1)}),
    ("total", {("101", 170, 80, 180, 200, 30000.0, 0, 0, 1, 0),
               ("105", 80, 150, 100, 0, 12500.0, 0, 0, 0, 1)}),
])
def test_golden_example(spark, agg, expected):
    products, reviews = _golden(spark)
    got = features.feature_frames(products, reviews, agg).features.collect()
    assert {tuple(r) for r in got} == expected


def test_total_scores_never_below_first(spark):
    path = data_dir("sf0.01")
    first = {r.pdt_id: r for r in features.load_frames(spark, path).features.collect()}
    total = {r.pdt_id: r for r in features.load_frames(spark, path, "total").features.collect()}
    assert set(first) == set(total)
    for pid, t in total.items():
        for c in ["spreadability", "irritation", "stickiness", "scent"]:
            assert t[c] >= first[pid][c]
