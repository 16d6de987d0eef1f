from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from storelens.functions.localtime import local_date, local_day_bounds, local_ts
from storelens.functions.rates import rounded_ratio
from storelens.functions.urls import normalize_path, page_type, search_term_key, strip_site_origin

NORMALIZED = [
    (None, "/"),
    ("", "/"),
    ("https://shop.example.com", "/"),
    ("https://www.example.com/", "/"),
    ("http://example.com/category/bags///", "/category/bags"),
    ("https://example.com//", ""),
    ("https://example.com/?a=1", "/?a=1"),
    ("https://example.com/a/?b=1", "/a/?b=1"),
    ("https://example.com/a/#top", "/a/#top"),
    ("https://example.com/A//b/", "/A//b"),
    ("https://m.example.com/a/", "https://m.example.com/a"),
    ("HTTPS://EXAMPLE.COM/a", "HTTPS://EXAMPLE.COM/a"),
    ("https://example.com.other.test/a", ".other.test/a"),
    ("https://example.com:8080/a", ":8080/a"),
]


def test_normalize_path_cases(spark):
    df = spark.createDataFrame([(u,) for u, _ in NORMALIZED], "u string")
    got = [r[0] for r in df.select(normalize_path(F.col("u"))).collect()]
    assert got == [e for _, e in NORMALIZED]


def test_normalize_is_not_idempotent(spark):
    df = spark.createDataFrame([("https://example.com//",)], "u string")
    once = df.select(normalize_path(F.col("u")).alias("u"))
    assert once.collect()[0][0] == ""
    assert once.select(normalize_path(F.col("u"))).collect()[0][0] == "/"


def test_strip_origin_only_once_and_anchored(spark):
    df = spark.createDataFrame([("https://shop.example.comhttps://example.com/x",), ("x https://example.com/",)], "u string")
    got = [r[0] for r in df.select(strip_site_origin(F.col("u"))).collect()]
    assert got == ["https://example.com/x", "x https://example.com/"]


@pytest.mark.parametrize(
    "path,expected",
    [("/", "HOME"), ("", "HOME"), ("//", "HOME"), ("/?hl=en", "HOME"), ("/category", "CATEGORY"),
     ("/category/bags?sort=top", "CATEGORY"), ("/categoryx", "OTHER"), ("/product/EX1", "PRODUCT"),
     ("/search?q=a", "SEARCH"), ("/cart", "CHECKOUT"), ("/checkout/complete", "CHECKOUT"), ("/help", "OTHER"),
     ("/Product/1", "OTHER"), ("https://m.example.com/product/1", "OTHER"), ("/product#x", "PRODUCT")],
)
def test_page_type(spark, path, expected):
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(page_type(F.col("p"))).collect()[0][0] == expected


def test_search_term_key(spark):
    # Made-up search terms with odd spacing, case, accents and scripts.
    df = spark.createDataFrame([("  Hoodie　 BLUE ",), ("Café",), ("ジャケット",), ("   ",)], "t string")
    got = [r[0] for r in df.select(search_term_key(F.col("t"))).collect()]
    assert got == ["hoodie blue", "café", "ジャケット", ""]


LOCAL = [
    (datetime(2020, 11, 1, 6, 59, 59, tzinfo=timezone.utc), "2020-10-31 23:59:59", False),
    (datetime(2020, 11, 1, 7, 0, 0, tzinfo=timezone.utc), "2020-11-01 00:00:00", True),
    (datetime(2020, 11, 1, 8, 30, 0, tzinfo=timezone.utc), "2020-11-01 01:30:00", True),
    (datetime(2020, 11, 1, 9, 30, 0, tzinfo=timezone.utc), "2020-11-01 01:30:00", True),
    (datetime(2020, 12, 21, 7, 59, 59, tzinfo=timezone.utc), "2020-12-20 23:59:59", True),
    (datetime(2020, 12, 21, 8, 0, 0, tzinfo=timezone.utc), "2020-12-21 00:00:00", False),
]


@pytest.mark.parametrize("session_tz", ["UTC", "Asia/Seoul"])
def test_local_time_and_window(spark, session_tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        lo, hi = local_day_bounds("2020-11-01", "2020-12-20")
        df = spark.createDataFrame([(t,) for t, _, _ in LOCAL], "ts timestamp")
        rows = df.select(
            F.date_format(local_ts("ts"), "yyyy-MM-dd HH:mm:ss").alias("l"),
            ((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi))).alias("inside"),
            local_date("ts").alias("d"),
        ).collect()
        assert [r["l"] for r in rows] == [l for _, l, _ in LOCAL]
        assert [r["inside"] for r in rows] == [i for _, _, i in LOCAL]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rounded_ratio_is_exact_half_up(spark):
    pairs = [(n, d) for d in range(1, 401) for n in range(0, d + 1, 7)] + [(201, 400), (50, 123), (0, 0), (5, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", rounded_ratio("n", "d", 3).alias("r")).collect()
    for r in got:
        if r["d"] == 0:
            assert r["r"] is None
        else:
            expect = ((2000 * r["n"] + r["d"]) // (2 * r["d"])) / 1000
            assert r["r"] == expect, (r["n"], r["d"])
    assert [r["r"] for r in got if (r["n"], r["d"]) == (201, 400)] == [0.503]
