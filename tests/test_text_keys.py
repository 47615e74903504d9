"""Search terms and normalised city keys against plain-Python versions."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from urllib.parse import unquote

import pytest

from quarry.functions.text import city_key_text, decode_query_value
from quarry.jobs import loan_jobs, weblog_jobs
from quarry.plans import loans as P
from quarry.plans import weblogs


@pytest.mark.parametrize(
    "raw, decoded",
    [
        ("granite+mug", "granite mug"),
        ("cr%C3%A8me+skillet", "crème skillet"),
        ("100%25", "100%"),
        ("bad%zzescape", "bad%zzescape"),
        ("half%C3", "half%C3"),
        ("%E2%82%AC5", "€5"),
        ("a%2Bb", "a+b"),
        ("", ""),
    ],
)
def test_decode_query_value(raw, decoded):
    assert decode_query_value(raw) == decoded


def test_city_key_text():
    composed = unicodedata.normalize("NFC", "Lúmeña Flats")
    decomposed = unicodedata.normalize("NFD", "Lúmeña Flats")
    assert composed != decomposed
    assert city_key_text(composed) == city_key_text(decomposed) == city_key_text("  lúmeña   flats ") == "LÚMEÑA FLATS"
    assert city_key_text("   ") is None and city_key_text(None) is None


def brute_terms(values, ips):
    out = defaultdict(lambda: [0, set()])
    for value, ip in zip(values, ips):
        tokens = value.split(" ")
        url = tokens[6] if len(tokens) > 6 else ""
        if "?" not in url or url.split("?", 1)[0] != "/search":
            continue
        query = url.split("?", 1)[1].split("#", 1)[0]
        found = None
        for part in query.split("&"):
            if part.startswith("q="):
                found = part[2:]
                break
        if found is None:
            continue
        term = re.sub(r"\s+", " ", decode_query_value(found).lower()).strip(" ")
        if term:
            out[term][0] += 1
            out[term][1].add(ip)
    return {k: (v[0], len(v[1])) for k, v in out.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_search_terms_match_python(spark, data_dir, dataset):
    log = weblog_jobs.access_log(spark, data_dir(dataset))
    rows = log.select("value").collect()
    values = [r["value"] for r in rows]
    want = brute_terms(values, [v.split(" ", 1)[0] for v in values])
    got = {r["term"]: (r["searches"], r["clients"]) for r in weblogs.search_term_counts(log).collect()}
    assert got == want
    assert unquote("cr%C3%A8me") in {t.split(" ")[0] for t in got} or not got


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_city_keys_match_python(spark, data_dir, dataset):
    loans = loan_jobs._loan_data(spark, data_dir(dataset)).select("City", "JobsRetained").collect()
    want = defaultdict(lambda: [None, 0, set()])
    for r in loans:
        key = city_key_text(r["City"])
        entry = want[key]
        if r["JobsRetained"] is not None:
            entry[0] = (entry[0] or 0) + r["JobsRetained"]
        entry[1] += 1
        if r["City"] is not None:
            entry[2].add(r["City"])
    want = {k: (v[0], v[1], len(v[2])) for k, v in want.items()}
    got = {r["city_key"]: (r["jobsretained"], r["loans"], r["spellings"])
           for r in P.jobs_per_city_normalized(loan_jobs._loan_data(spark, data_dir(dataset))).collect()}
    assert got == want


def test_only_bad_bytes_stay_escaped():
    assert decode_query_value("a%20%FFb") == "a %FFb"
    assert decode_query_value("%C3%A9%C3%20%E2%82") == "é%C3 %E2%82"
