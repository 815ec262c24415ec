import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cosmoseg.sources import pages
from cosmoseg.sources.inputs import read_table
from tests import html_tree as ref
from tests.conftest import assert_same_rows, data_dir

CARD_COLS = ["fetch_id", "page_no", "item_pos", "pdt_id", "product_name", "brand_name",
             "price", "review_num", "fetched_at"]
REVIEW_COLS = ["fetch_id", "pdt_id", "review_detailquestion", "response", "response_percent",
               "response_pos", "fetched_at"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_cards_match_tree_reader(spark, folder):
    table = read_table(spark, data_dir(folder), "listing_pages")
    expected = []
    for r in table.toLocalIterator():
        expected += ref.listing_cards(r.fetch_id, r.page_no, r.fetched_at, r.status, r.html)
    got = pages.listing_cards(table)
    assert_same_rows(got, pd.DataFrame(expected, columns=CARD_COLS), CARD_COLS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_rows_match_tree_reader(spark, folder):
    table = read_table(spark, data_dir(folder), "product_pages")
    expected, reasons = [], {}
    for r in table.toLocalIterator():
        reason, rows = ref.review_page(r.fetch_id, r.url, r.fetched_at, r.status, r.html)
        expected += rows
        reasons[r.fetch_id] = reason
    parsed = pages.review_pages(table)
    assert_same_rows(pages.review_rows(parsed), pd.DataFrame(expected, columns=REVIEW_COLS),
                     REVIEW_COLS)
    got = {r.fetch_id: (r.outcome, r.reason) for r in parsed.select(
        "fetch_id", "outcome", "reason").collect()}
    for fid, reason in reasons.items():
        outcome, got_reason = got[fid]
        if reason == "failed":
            assert outcome == "failed"
        else:
            assert got_reason == reason, fid


def _page(body: str) -> str:
    return f"<!DOCTYPE html><html><body>{body}</body></html>"


def test_listing_odd_cards(spark):
    # Made-up markup covering the untidy cases of stored listing pages.
    body = """<div class="thumbnail_list extra"><ul>
      <li class="item"><a href="/Product/00101"><div class="brand">A&amp;B</div>
        <div class="ellipsis x">Calm &quot;Toner&quot; </div>
        <span class="discount_price">30,000</span>
        <div class="review_box"> <div class="review_count">1,204</div> </div></a></li>
      <li><a href="https://shop.example/Product/103"><div class="brand">Dew</div>
        <div class="ellipsis">Day Cream</div>
        <div class="review_box"> </div></a>
      <li><a href="/Product/104"><div class="brand">NoName</div></a></li>
      <li><div class="ellipsis">No link</div></li>
      <li><a href="/Product/105"><div class="ellipsis">Cheap</div>
        <span class="discount_price">free</span></a></li>
    </ul></div>"""
    df = spark.createDataFrame(
        [(1, "u", 1, None, 200, _page(body)), (2, "u", 1, None, 200, body),
         (3, "u", 1, None, 500, "error"), (4, "u", 1, None, None, None)],
        "fetch_id bigint, url string, page_no int, fetched_at timestamp, status int, html string")
    rows = [tuple(r) for r in pages.listing_cards(df).select(
        "item_pos", "pdt_id", "product_name", "brand_name", "price", "review_num").collect()]
    assert rows == [(0, "101", 'Calm "Toner" ', "A&B", 30000, 1204),
                    (1, "103", "Day Cream", "Dew", None, 0),
                    (4, "105", "Cheap", None, None, 0)]


def test_review_page_odd_cases(spark):
    # Made-up review blocks, one page per rejection reason.
    good = """<section><div class="pdt_review--score"><h5>발림성은 어떤가요?</h5>
      <div class="pdt_review--per"><strong> 좋음 </strong><em>70%</em></div>
      <div class="pdt_review--per"><strong>보통</strong><em>30%</em></div></div></section>"""
    no_q = """<div class="pdt_review--score"><div class="pdt_review--per"><strong>좋음</strong>
      <em>70%</em></div></div>"""
    no_a = """<div class="pdt_review--score"><h5>향</h5><div class="pdt_review--per">
      <em>70%</em></div></div>"""
    bad = """<div class="pdt_review--score"><h5>향</h5><div class="pdt_review--per">
      <strong>좋음</strong><em>-%</em></div></div>"""
    pages_df = spark.createDataFrame(
        [(1, "https://shop.example/Product/101", None, 200, _page(good)),
         (2, "https://shop.example/Product/102", None, 200, _page(no_q)),
         (3, "https://shop.example/Product/103", None, 200, _page(no_a)),
         (4, "https://shop.example/Product/104", None, 200, _page(bad)),
         (5, "https://shop.example/Product/105", None, 200, _page("<p>no reviews</p>")),
         (6, "https://shop.example/Product/106", None, 200, good),
         (7, "https://shop.example/Product/107", None, 404, _page("")),
         (8, "https://shop.example/Product/108", None, None, None)],
        "fetch_id bigint, url string, fetched_at timestamp, status int, html string")
    parsed = pages.review_pages(pages_df)
    outcomes = {r.fetch_id: (r.outcome, r.reason) for r in parsed.collect()}
    assert outcomes == {1: ("ok", None), 2: ("rejected", "missing_question"),
                        3: ("rejected", "missing_answer"), 4: ("rejected", "bad_percent"),
                        5: ("empty", None), 6: ("rejected", "incomplete"),
                        7: ("failed", None), 8: ("failed", None)}
    rows = [tuple(r) for r in pages.review_rows(parsed).select(
        "pdt_id", "review_detailquestion", "response", "response_percent",
        "response_pos").collect()]
    assert rows == [("101", "발림성은 어떤가요?", " 좋음 ", 70.0, 0),
                    ("101", "발림성은 어떤가요?", "보통", 30.0, 1)]


def test_cards_of_untidy_lists(spark):
    # Made-up page: a heading before the list, a list inside a card and odd references.
    card = """<li><a href="/Product/{0}"><div class="ellipsis">{1}</div></a>{2}</li>"""
    body = ("<div class='thumbnail_list'><h2>Best</h2><div>x</div><ul>"
            + card.format(1, "Caf&eacute; &#9999999; &nosuch; &#xD800;", "<ul><li>red<li>blue</ul>")
            + card.format(2, "B &middot; C &#99999999999;", "") + "</ul></div><ul><li>other</ul>")
    row = spark.sql("select 1L fetch_id, 'u' url, 1 page_no, current_timestamp() fetched_at, 200 status")
    got = pages.listing_cards(row.withColumn("html", F.lit(_page(body)))).orderBy("item_pos").collect()
    assert [(r.item_pos, r.pdt_id, r.product_name) for r in got] == [
        (0, "1", "Caf\u00e9 \ufffd &nosuch; \ufffd"), (1, "2", "B \u00b7 C \ufffd")]


def test_pages_put_together_at_random_match_tree_reader(spark):
    # Made-up listings and review blocks from untidy pieces of markup.
    rng = random.Random(7)

    def name():
        return rng.choice(["Calm", "a < b", "&copy 2020", "&#150;", "<b>x</b> y", "<div>in</div> out", ""])

    def card():
        parts = [f"<a href='/Product/{rng.randint(1, 99)}'>", f"<A HREF=/Product/{rng.randint(1, 99)}>",
                 f"<div class='x ellipsis'>{name()}</div>", f"<DIV CLASS=ellipsis>{name()}</DIV>",
                 f'<div class="brand">{name()}</div>', "<span class=discount_price>1,200</span>",
                 "<div class='review_box'><div class='review_count'>3,100</div></div>",
                 "<ul><li>red<li>blue</ul>", "<ol><li>one</ol>", "<!-- <li> -->", "<script>'<li>'</script>"]
        body = "".join(rng.sample(parts, rng.randint(2, len(parts))))
        return rng.choice(["<li>{}</li>", "<LI>{}", "<li class=x>{}</li>\n"]).format(body)

    def some_cards():
        return "".join(card() for _ in range(rng.randint(0, 3)))

    def listing():
        lists = ["<ul>{}</ul>", "<UL id=b>{}</UL>", "<h2>More</h2><ul>{}</ul>", "<div><ul>{}</ul></div>",
                 "<ol>{}</ol>"]
        inner = "".join(rng.choice(lists).format(some_cards()) for _ in range(rng.randint(0, 3)))
        return f"<div class='thumbnail_list a'>{inner}</div>"

    def block():
        answers = "".join(rng.choice([
            "<div class=pdt_review--per><strong>{}</strong><em>7%</em></div>",
            "<DIV class='pdt_review--per b'><STRONG>{}</STRONG><EM>30%</EM></DIV>"]).format(name())
            for _ in range(rng.randint(0, 3)))
        return f"<div class='pdt_review--score'><H5>{name()}</H5>{answers}</div><!-- <div class='brand'> -->"

    made = [(k, f"http://s/{k}", 1, 200, _page("".join(
        rng.choice([listing, block])() for _ in range(rng.randint(0, 3))) + "<ul><li>other</ul>"))
        for k in range(400)]
    df = spark.createDataFrame(made, "fetch_id long, url string, page_no int, status int, html string").withColumn(
        "fetched_at", F.lit(None).cast("timestamp"))
    cards = [c for k, _, n, status, html in made for c in ref.listing_cards(k, n, None, status, html)]
    assert len(cards) > 200
    assert_same_rows(pages.listing_cards(df), pd.DataFrame(cards, columns=CARD_COLS), CARD_COLS)
    rows = [r for k, url, _, status, html in made for r in ref.review_page(k, url, None, status, html)[1]]
    assert len(rows) > 200
    assert_same_rows(pages.review_rows(pages.review_pages(df)), pd.DataFrame(rows, columns=REVIEW_COLS), REVIEW_COLS)


@pytest.mark.parametrize("block, reason", [
    ("<div class='pdt_review--per'><strong>x</strong><em>1%</em></div></div><h5>late</h5>",
     "missing_question"),
    ("<h5>q</h5><div class='pdt_review--per'><strong>x</strong></div></div><em>5%</em>",
     "missing_answer"),
    ("<h5>q</h5><div class='pdt_review--per'><strong>x</strong><em>-%</em></div></div>", "bad_percent"),
])
def test_blocks_end_at_their_own_close(spark, block, reason):
    # Made-up review blocks without a section around them.
    row = spark.sql("select 1L fetch_id, 'u/9' url, current_timestamp() fetched_at, 200 status")
    html = _page("<div class='pdt_review--score'>" + block)
    assert pages.review_pages(row.withColumn("html", F.lit(html))).head().reason == reason
