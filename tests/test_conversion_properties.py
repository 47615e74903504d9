"""Property tests: the Spark text conversions agree with plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions import loans as L

TEXT = st.text(alphabet="0123456789+-.eE $,/ abn", max_size=12)
DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def py_double(t):
    if t is None:
        return None
    s = t.strip(" ")
    return float(s) if DECIMAL.fullmatch(s) else None


def py_int(t):
    if t is None:
        return None
    s = t.strip(" ")
    if not INTEGER.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def py_date(t):
    if t is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if m:
        month, day, year = (int(g) for g in m.groups())
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
        if not m:
            return None
        year, month, day = (int(g) for g in m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60))
def test_number_conversions(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [tuple(r) for r in df.select(L.cast_double("t"), L.cast_int("t")).collect()]
    assert got == [(py_double(v), py_int(v)) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789/-", max_size=11)), min_size=1, max_size=60))
def test_date_conversion(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(L.approval_date("t")).collect()]
    assert got == [py_date(v) for v in values]


RANGES = list(L.DEFAULT_BANDS)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.builds(lambda c, r, tail: c + " " + r + tail, st.sampled_from("abzAZ1 $"), st.sampled_from(RANGES),
              st.sampled_from(["", " ", "x"])),
    TEXT,
), min_size=1, max_size=60))
def test_band_labels(spark, labels):
    def py_band(label):
        if label is None:
            return None
        if re.fullmatch(r"[a-z] .*", label, flags=re.S) and label[2:] in L.DEFAULT_BANDS:
            return L.DEFAULT_BANDS[label[2:]]
        return py_double(label)

    df = spark.createDataFrame([(v,) for v in labels], "t string")
    got = [r[0] for r in df.select(L.band_midpoint("t")).collect()]
    assert got == [py_band(v) for v in labels]


LOG_PIECES = [
    "10.0.0.1", "-", "[01/Mar/2026:16:00:03", "-0800]", "+0530]", "01/Mar/2026:16:00:03 +0900", '"GET',
    "/shop/product/red%20mug", "/product/a+b?x=1", "/byproduct/x", "/shop/Product/y", "/shop/product/",
    "/product/z#frag", "/shop/product/k/add_to_cart", "/search?q=/product/q", 'HTTP/1.1"', "200", "512",
    '"-"', '"http://shop.example/product/r"', "", "junk",
]
DATE_RE = re.compile(r"([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})")


def py_fields(line):
    ip = line.split(" ", 1)[0]
    m = DATE_RE.search(line)
    date = m.group(1) if m else ""
    tokens = line.split(" ")
    url = tokens[6] if len(tokens) > 6 else ""
    before_query = url.split("?", 1)[0]
    product = ""
    at = before_query.find("/product/")
    if at >= 0:
        name = re.match(r"[^/?#]*", before_query[at + len("/product/"):]).group(0)
        product = name.replace("%20", " ")
    return ip, date, url, product


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(LOG_PIECES), max_size=11).map(" ".join), min_size=1, max_size=50))
def test_log_fields(spark, lines):
    from quarry.plans import weblogs

    rows = [(i, "f", dt.datetime(2026, 3, 2), v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, source_file string, arrived_at timestamp, value string")
    got = {r["line_id"]: (r["ip"], r["date"], r["url"], r["product"]) for r in weblogs.parse_fields(df).collect()}
    assert got == {i: py_fields(v) for i, v in enumerate(lines)}
    kept = sorted(r["line_id"] for r in weblogs.tokenize(df, keep=("line_id",)).collect())
    assert kept == [i for i, v in enumerate(lines) if py_fields(v)[3]]
