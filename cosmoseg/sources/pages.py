"""Extraction of product cards and review summaries from stored shop pages.

Pages are parsed with Spark's own string and regular-expression functions, so the work
stays in the JVM and scales with the page table; there is no per-row Python. The markup is
cut into elements by splitting on their opening tags (an element ends where the next one
starts, which also closes a card whose ``</li>`` is missing), and each field is read from
its element. Elements are matched by class token, so extra class names are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosmoseg.functions import (
    count_or_zero,
    html_text,
    last_path_segment,
    once,
    parse_int,
    parse_percent,
    strip_thousands,
)

END_OF_PAGE = "</html>"
_REST = 1 << 30


def tidy(html: Column) -> Column:
    """``html`` with tag names in lower case and without comments, scripts and styles.

    Pages that have none of these are only searched, not rewritten.
    """
    def lower(piece: Column) -> Column:
        name = F.regexp_extract(piece, "^/?[A-Za-z][A-Za-z0-9]*", 0)
        return F.concat(F.lower(name), F.substr(piece, F.length(name) + 1))

    pieces = F.transform(F.split(html, "<", -1), lambda p, i: F.when(i == 0, p).otherwise(lower(p)))
    lowered = F.when(html.rlike("<[/a-z0-9]*[A-Z]"), F.array_join(pieces, "<")).otherwise(html)
    hidden = lambda page: page.contains("<!--") | page.contains("<script") | page.contains("<style")
    return once(lowered, lambda page: F.when(hidden(page), F.regexp_replace(
        page, r"(?s)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "")).otherwise(page))


def _attribute(name: str, value: str, bare: str) -> str:
    """Regex for an attribute in double, single or no quotes; ``value`` has {q} for what ends it."""
    quoted = "|".join(q + value.replace("{q}", q) + q for q in "\"'")
    return rf"\s(?i:{name})\s*=\s*(?:{quoted}|{bare}(?=[\s>]))"


def open_tag(tag: str, css_class: str) -> str:
    """Regex for the opening tag of ``tag`` whose class list holds the token ``css_class``."""
    listed = rf"(?:[^{{q}}>]*\s)?{css_class}(?:\s[^{{q}}>]*)?"
    return rf"<{tag}\b[^>]*?{_attribute('class', listed, css_class)}[^>]*>"


def element_text(fragment: Column, tag: str, css_class: str) -> Column:
    """Raw inner markup of the first such element in the fragment ('' when absent)."""
    opening = open_tag(tag, css_class)
    return once(F.regexp_extract(fragment, rf"(?s){opening}(.*?)(?:</{tag}>|$)", 1), lambda inner: F.when(
        inner.contains(f"<{tag}"),  # an element of the same kind inside
        own_content(F.regexp_extract(fragment, rf"(?s){opening}(.*)", 1), tag)).otherwise(inner))


def has_element(fragment: Column, tag: str, css_class: str) -> Column:
    return fragment.rlike(open_tag(tag, css_class))


def usable(status: Column, html: Column) -> Column:
    """A stored fetch worth parsing: HTTP 200 with a complete body."""
    return (status == 200) & html.isNotNull() & html.contains(END_OF_PAGE)


def _computed(value: Column) -> Column:
    """``value`` as a column of its own row, so that later filters can't make Spark parse again."""
    return F.explode(F.array(value))


def _children(fragment: Column, opening: str) -> Column:
    """Pieces of ``fragment`` that start at each match of ``opening`` (the text before the
    first match is dropped)."""
    return F.slice(F.split(fragment, opening, -1), 2, _REST)


def own_content(fragment: Column, tag: str) -> Column:
    """``fragment``, which follows an opening ``tag``, up to the tag that closes that element.

    Elements of the same kind inside it are skipped; an element never closed goes to the end.
    """
    close = f"</{tag}>"

    def opened(piece: Column) -> Column:
        without = F.replace(piece, F.lit(f"<{tag}"), F.lit(""))
        return ((F.length(piece) - F.length(without)) / (len(tag) + 1)).cast("int")

    read = F.aggregate(
        F.split(fragment, close, -1), F.struct(F.lit(1).alias("depth"), F.lit(0).alias("closed")),
        lambda s, p: F.when(s["depth"] == 0, s).otherwise(F.struct(
            (s["depth"] + opened(p) - 1).alias("depth"), (s["closed"] + 1).alias("closed"))))
    return F.array_join(F.slice(F.split(fragment, close, -1), 1, read["closed"]), close)


# ---------------------------------------------------------------- listing pages

LISTING = open_tag("div", "thumbnail_list")
LINK = r"<a\b[^>]*?\s(?i:href)\s*=\s*[\"']?([^\"'\s>]*)"


def _card_struct(card: Column) -> Column:
    href = F.regexp_extract(card, LINK, 1)
    pdt = parse_int(last_path_segment(href))
    price = parse_int(strip_thousands(html_text(element_text(card, "span", "discount_price"))))
    reviews = parse_int(strip_thousands(html_text(element_text(card, "div", "review_count"))))
    return F.struct(
        pdt.cast("string").alias("pdt_id"),
        F.when(has_element(card, "div", "ellipsis"),
               html_text(element_text(card, "div", "ellipsis"))).alias("product_name"),
        F.when(has_element(card, "div", "brand"),
               html_text(element_text(card, "div", "brand"))).alias("brand_name"),
        F.when(has_element(card, "span", "discount_price"), price.try_cast("int")).alias("price"),
        count_or_zero(F.when(has_element(card, "div", "review_count"),
                             reviews.try_cast("int"))).alias("review_num"),
    )


#: Elements that may stand between the listing and a list, which then isn't one of its own.
WRAPPERS = "(?:div|section|article|aside|nav|header|footer|main)"


def _cards(html: Column) -> Column:
    """The markup of each ``li`` directly in a list of the listing, in page order.

    A listing is read tag by tag of its lists. The state holds how many lists are open, how many
    elements around the next list, whether the outer list is one of the listing's own and the
    cards so far. Lists inside a card belong to it.
    """
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("around"), F.lit(False).alias("own"),
                     F.array().cast("array<string>").alias("cards"))

    def add(s: Column, p: Column) -> Column:
        opens = p.rlike(r"^<[uo]l[\s>/]")
        depth = (F.when(opens, s["depth"] + 1)
                 .when(p.rlike("^</[uo]l"), F.greatest(s["depth"] - 1, F.lit(0))).otherwise(s["depth"]))
        around = F.when(depth == 0, s["around"] + F.regexp_count(p, F.lit(rf"<{WRAPPERS}[\s>]"))
                        - F.regexp_count(p, F.lit(f"</{WRAPPERS}"))).otherwise(s["around"])
        own = F.when(opens & (s["depth"] == 0), p.startswith("<ul") & (s["around"] == 0)).otherwise(s["own"])
        size = F.size(s["cards"])
        cards = (F.when((depth == 0) | ~own, s["cards"])
                 .when(p.rlike(r"^<li[\s>/]") & (depth == 1), F.array_append(s["cards"], p))
                 .when((size > 0) & ~(opens & (depth == 1)), F.array_append(
                     F.slice(s["cards"], 1, size - 1), F.concat(F.try_element_at(s["cards"], size), p)))
                 .otherwise(s["cards"]))
        return F.struct(depth.alias("depth"), around.alias("around"), own.alias("own"), cards.alias("cards"))

    return F.flatten(F.transform(_children(html, LISTING), lambda x: F.aggregate(
        F.split(own_content(x, "div"), r"(?=</?[uo]l[\s>/])|(?=<li[\s>/])", -1), start, add)["cards"]))


def parse_listing_pages(pages: DataFrame) -> DataFrame:
    """Per listing fetch: its outcome and the array of its cards, in page order.

    outcome is 'failed' (not HTTP 200 or no body), 'rejected' (cut-off body), 'empty'
    (no cards) or 'ok'. Each card keeps ``item_pos``, its position among the page's
    ``li`` elements; cards without a link or a name are dropped from the array.
    """
    status, html = F.col("status"), F.col("html")
    cards = F.filter(
        F.transform(_cards(tidy(html)),
                    lambda c, i: _card_struct(c).withField("item_pos", i)),
        lambda c: c["pdt_id"].isNotNull() & c["product_name"].isNotNull())
    base = pages.select(
        "fetch_id", "url", "page_no", "fetched_at", "status",
        (F.when(status.isNull() | (status != 200) | html.isNull(), F.lit("failed"))
         .when(~html.contains(END_OF_PAGE), F.lit("rejected"))).alias("outcome"),
        _computed(F.when(usable(status, html), cards)).alias("cards"))
    return base.withColumn("outcome", F.coalesce(
        F.col("outcome"), F.when(F.size("cards") == 0, F.lit("empty")).otherwise(F.lit("ok"))))


def cards_of(parsed: DataFrame) -> DataFrame:
    """One row per card of the parsed listing fetches."""
    rows = parsed.filter(F.col("outcome") == "ok").select(
        "fetch_id", "page_no", "fetched_at", F.explode("cards").alias("c"))
    return rows.select("fetch_id", "page_no", F.col("c.item_pos").cast("int").alias("item_pos"),
                       "c.pdt_id", "c.product_name", "c.brand_name", "c.price", "c.review_num",
                       "fetched_at")


def listing_cards(pages: DataFrame) -> DataFrame:
    """One row per product card of each usable listing page, in page order.

    Every fetch of a url gives its own rows. Cards without a link or a name are
    skipped; ``item_pos`` numbers the ``li`` elements of a page from 0 as they appear.
    """
    return cards_of(parse_listing_pages(pages))


# ---------------------------------------------------------------- product pages

SCORE_BLOCK = open_tag("div", "pdt_review--score")
ANSWER = open_tag("div", "pdt_review--per")
H5 = r"(?s)<h5\b[^>]*>(.*?)(?:</h5>|$)"
STRONG = r"(?s)<strong\b[^>]*>(.*?)(?:</strong>|$)"
EM = r"(?s)<em\b[^>]*>(.*?)(?:</em>|$)"


def _parsed_blocks(html: Column) -> Column:
    """Array of score blocks, each a struct of its question and its answers, decoded."""
    blocks = F.transform(_children(html, SCORE_BLOCK),
                         lambda b: own_content(F.substring_index(b, "</section>", 1), "div"))
    return F.transform(blocks, lambda b: F.struct(
        b.rlike(r"<h5\b").alias("has_q"),
        html_text(F.regexp_extract(b, H5, 1)).alias("q"),
        F.transform(F.transform(_children(b, ANSWER), lambda a: own_content(a, "div")),
                    lambda a: F.struct(
            a.rlike(r"<strong\b").alias("has_s"),
            a.rlike(r"<em\b").alias("has_e"),
            html_text(F.regexp_extract(a, STRONG, 1)).alias("s"),
            parse_percent(html_text(F.regexp_extract(a, EM, 1))).alias("percent"),
        )).alias("answers"),
    ))


def review_pages(pages: DataFrame) -> DataFrame:
    """Per product fetch: its outcome, the reason a page is rejected, and its answers.

    outcome is 'failed' (not HTTP 200 or no body), 'rejected' (cut off, or a block
    without its question, an answer without text or share, or a share that is not a
    whole number), 'empty' (no answers) or 'ok'.
    """
    status, html = F.col("status"), F.col("html")
    blocks = F.col("blocks")
    answers = F.flatten(F.transform(blocks, lambda b: F.transform(
        b["answers"], lambda a: F.struct(b["q"].alias("q"), a["s"].alias("s"), a["percent"].alias("percent"),
                                         a["has_s"].alias("has_s"), a["has_e"].alias("has_e")))))
    with_blocks = pages.select(
        "fetch_id", "url", "fetched_at", "status",
        html.isNull().alias("html_null"),
        F.coalesce(html.contains(END_OF_PAGE), F.lit(False)).alias("complete"),
        _computed(F.when(usable(status, html), _parsed_blocks(tidy(html)))).alias("blocks"))
    flat = with_blocks.withColumn("answers", answers)
    no_question = F.exists(blocks, lambda b: ~b["has_q"])
    no_answer = F.exists(F.col("answers"), lambda a: ~(a["has_s"] & a["has_e"]))
    bad_pct = F.exists(F.col("answers"), lambda a: a["percent"].isNull())
    reason = (F.when(status.isNull() | (status != 200) | F.col("html_null"), F.lit(None))
              .when(~F.col("complete"), F.lit("incomplete"))
              .when(no_question, F.lit("missing_question"))
              .when(no_answer, F.lit("missing_answer"))
              .when(bad_pct, F.lit("bad_percent")))
    outcome = (F.when(status.isNull() | (status != 200) | F.col("html_null"), F.lit("failed"))
               .when(F.col("reason").isNotNull(), F.lit("rejected"))
               .when(F.size("answers") == 0, F.lit("empty"))
               .otherwise(F.lit("ok")))
    return (flat.withColumn("reason", reason)
            .withColumn("outcome", outcome)
            .select("fetch_id", "url", "fetched_at", "status", "outcome", "reason",
                    F.when(F.col("outcome") == "ok", F.col("answers")).alias("answers")))


def review_rows(parsed: DataFrame) -> DataFrame:
    """One row per answer of every accepted product fetch, in page order."""
    rows = parsed.filter(F.col("outcome") == "ok").select(
        "fetch_id", "url", "fetched_at",
        F.posexplode("answers").alias("response_pos", "a"))
    return rows.select(
        "fetch_id",
        last_path_segment(F.col("url")).alias("pdt_id"),
        F.col("a.q").alias("review_detailquestion"),
        F.col("a.s").alias("response"),
        F.col("a.percent").cast("double").alias("response_percent"),
        F.col("response_pos").cast("int").alias("response_pos"),
        "fetched_at",
    )
