"""Log-line parsing on hand-written lines, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import weblog as W
from quarry.plans import weblogs

# Made-up log lines for the tests; addresses and agents are invented.
DATE = "01/Mar/2026:16:00:03 -0800"


def line(target: str, date: str = DATE, referrer: str = "-", method: str = "GET") -> str:
    return f'10.0.0.1 - - [{date}] "{method} {target} HTTP/1.1" 200 512 "{referrer}" "fixture/1.0"'


def log_df(spark, values):
    rows = [(i, "web-01/access-20260301-16.log", dt.datetime(2026, 3, 2), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, arrived_at timestamp, value string")


def products(spark, values):
    return [r["product"] for r in weblogs.tokenize(log_df(spark, values)).collect()]


@pytest.mark.parametrize(
    "target, expected",
    [
        ("/shop/product/red%20widget", ["red widget"]),
        ("/shop/product/ring/add_to_cart", ["ring"]),
        ("/product/a+b%27s%", ["a+b%27s%"]),
        ("/product/ring?c=1", ["ring"]),
        ("/product/ring#top", ["ring"]),
        ("/shop/product/cr%C3%A8me%20kettle", ["cr%C3%A8me kettle"]),
        ("/home", []),
        ("/product/", []),
        ("/shop/product/", []),
        ("/byproduct/ring", []),
        ("/shop/Product/ring", []),
        ("/search?q=/product/ring", []),
    ],
)
def test_product_from_target(spark, target, expected):
    assert products(spark, [line(target)]) == expected


def test_url_keeps_escapes(spark):
    row = weblogs.tokenize(log_df(spark, [line("/shop/product/red%20widget")])).first()
    assert row["url"] == "/shop/product/red%20widget"
    assert row["ip"] == "10.0.0.1"
    assert row["date"] == DATE


def test_referrer_never_names_the_product(spark):
    assert products(spark, [line("/home", referrer="http://shop.example/shop/product/ring")]) == []


def test_both_offset_signs_are_dates(spark):
    rows = weblogs.tokenize(log_df(spark, [line("/product/ring", date="01/Mar/2026:16:00:03 +0900")])).collect()
    assert rows[0]["date"] == "01/Mar/2026:16:00:03 +0900"


def test_junk_and_empty_lines(spark):
    values = ["", "junk", "-", "\t", 'GET /product/ring HTTP/1.1']
    assert products(spark, values) == []
    parsed = {r["line_id"]: r for r in weblogs.parse_fields(log_df(spark, values)).collect()}
    assert len(parsed) == len(values)
    assert tuple(parsed[0][c] for c in ("ip", "date", "url", "product")) == ("", "", "", "")
    assert parsed[1]["ip"] == "junk" and parsed[1]["url"] == ""


def test_doubled_space_shifts_the_target(spark):
    value = line("/shop/product/ring").replace("10.0.0.1 ", "10.0.0.1  ", 1)
    parsed = weblogs.parse_fields(log_df(spark, [value])).first()
    assert parsed["url"] == '"GET'
    assert parsed["product"] == ""


def test_event_time_is_utc(spark):
    df = spark.createDataFrame(
        [("01/Mar/2026:16:00:03 -0800",), ("02/Mar/2026:05:30:03 +0530",), ("31/Feb/2026:00:00:00 +0000",), ("",)],
        "d string",
    )
    got = [r[0] for r in df.select(W.event_time("d")).collect()]
    assert got[0] == dt.datetime(2026, 3, 2, 0, 0, 3)
    assert got[1] == dt.datetime(2026, 3, 2, 0, 0, 3)
    assert got[2] is None and got[3] is None


def test_status_method_bytes_and_quoted_fields(spark):
    values = [
        line("/home"),
        '10.0.0.2 - - [01/Mar/2026:16:00:03 -0800] "HEAD /x HTTP/1.1" 304 -',
        '10.0.0.3 - - [01/Mar/2026:16:00:03 -0800] "GET /x HTTP/1.1" abc 12',
        "no quotes at all",
    ]
    df = log_df(spark, values).select(
        W.request_method("value").alias("m"), W.log_status("value").alias("s"), W.log_bytes("value").alias("b"),
        W.log_referrer("value").alias("r"), W.log_agent("value").alias("a"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got[0] == ("GET", "200", 512, "-", "fixture/1.0")
    assert got[1] == ("HEAD", "304", 0, None, None)
    assert got[2] == ("GET", None, 12, None, None)
    assert got[3] == (None, None, 0, None, None)


def test_referrer_host_and_path(spark):
    df = spark.createDataFrame(
        [("http://Shop.Example/shop/product/x?a=1",), ("https://search.example:8443",), ("-",), ("http:///x",)],
        "r string",
    )
    got = [tuple(r) for r in df.select(W.referrer_host("r"), W.referrer_path("r")).collect()]
    assert got[0] == ("shop.example", "/shop/product/x")
    assert got[1][0] == "search.example"
    assert got[2][0] is None
    assert got[3][0] is None


def test_well_formed_lines(spark):
    values = [
        line("/home"),
        '10.0.0.2 - - [01/Mar/2026:16:00:03 -0800] "GET /x HTTP/1.0" 200 -',
        '10.0.0.2 - - [01/Mar/2026:16:00:03 -0800] "GET /x HTTP/1.0" 200',
        line("/home").replace("10.0.0.1 ", "10.0.0.1  ", 1),
        '10.0.0.2 - - [01/Mar/2026:16:00:03 -0800] "get /x HTTP/1.0" 200 5',
        '10.0.0.2 - - [01/Mar/2026:16:00:03 -0800] "\\x16\\x03" 400 226 "-" "-"',
        line("/home") + " ",
        "",
    ]
    got = [r[0] for r in log_df(spark, values).select(W.is_well_formed("value")).collect()]
    assert got == [True, True, False, False, False, False, False, False]


def test_product_rest(spark):
    df = spark.createDataFrame(
        [("/shop/product/x",), ("/shop/product/x/add_to_cart",), ("/product/x?ref=a",), ("/home",),
         ("/shop/product/x/add_to_cart/more",)],
        "u string",
    )
    assert [r[0] for r in df.select(W.product_rest("u")).collect()] == ["", "/add_to_cart", "", None,
                                                                        "/add_to_cart/more"]


def test_utc_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("01/Mar/2026:23:30:00 -0800",)], "d string").select(
            W.utc_day(W.event_time("d")).alias("day"), F.unix_seconds(W.utc_trunc(W.event_time("d"), 3600)).alias("h")
        )
        row = df.first()
        assert row["day"] == dt.date(2026, 3, 2)
        assert row["h"] == int(dt.datetime(2026, 3, 2, 7, 0, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_file_source(spark, tmp_path):
    from quarry.sources.files import scan_text

    path = tmp_path / "access-log.txt"
    path.write_text("\n".join([line("/shop/product/red%20widget"), "junk", "", line("/home")]) + "\n")
    hits = weblogs.tokenize(scan_text(spark, str(path))).collect()
    assert [(r["product"], r["ip"]) for r in hits] == [("red widget", "10.0.0.1")]
