import html

import pytest
from pyspark.sql import functions as F

from cosmoseg.functions import text

SAMPLES = ["A&amp;B", "say &quot;hi&quot;", "&lt;b&gt;", "it&#39;s", "&#xAC00;&#44032;",
           "&amp;lt;", "a&nbsp;b", "& alone", "&unknown; x", "plain", "",
           "&#x1F600; smile", "trailing &", "&copy 2020", "&#38 x", "&#x26x", "&notit; &notin;", "&AMP &ampx",
           "&#0;&#1;&#11;&#13;&#127;&#xFFFF;&#x1FFFE;&#xFDD0;.", "&#x110000;&#99999999999;&#xD800", "&#;&#x;&;",
           *[f"&#{n};&#{n} " for n in range(125, 162)], "&frac12&frac123 &Yacute", "&bne;&ThickSpace;"]


def test_unescape_matches_standard_library(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    got = [r.u for r in df.select(text.html_unescape(F.col("s")).alias("u")).collect()]
    assert got == [html.unescape(s) for s in SAMPLES]


@pytest.mark.parametrize("raw,value", [("70%", 70), (" 5 %", 5), ("-%", None), ("%", None),
                                       ("1.5%", None), ("+3%", 3)])
def test_parse_percent(spark, raw, value):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(text.parse_percent(F.col("s")).alias("p")).first().p == value
