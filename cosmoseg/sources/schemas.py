"""Declared schemas of the raw inputs and of the tables the library writes."""

from __future__ import annotations

from pyspark.sql import types as T

LISTING_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

PRODUCT_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("pdt_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("review_num", T.IntegerType()),
    T.StructField("crawled_at", T.TimestampType()),
])

REVIEW_DETAIL = T.StructType([
    T.StructField("pdt_id", T.StringType()),
    T.StructField("review_detailquestion", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("response_percent", T.DoubleType()),
    T.StructField("response_pos", T.IntegerType()),
    T.StructField("crawled_at", T.TimestampType()),
])

PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("spreadability", T.IntegerType()),
    T.StructField("irritation", T.IntegerType()),
    T.StructField("stickiness", T.IntegerType()),
    T.StructField("scent", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("skin_type", T.StringType()),
    T.StructField("answered_at", T.TimestampType()),
])

RAW = {
    "listing_pages": LISTING_PAGES,
    "product_pages": PRODUCT_PAGES,
    "products": PRODUCTS,
    "review_detail": REVIEW_DETAIL,
    "profiles": PROFILES,
}

# Stored tables carry the fetch that produced each row, so appends can be made idempotent.
STORED_PRODUCTS = T.StructType(PRODUCTS.fields + [T.StructField("fetch_id", T.LongType())])
STORED_REVIEWS = T.StructType(REVIEW_DETAIL.fields + [T.StructField("fetch_id", T.LongType())])

PAGE_REPORT = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])
