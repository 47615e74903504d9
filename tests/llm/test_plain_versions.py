"""Operators with an index or signatures give what trying everything gives."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm.decontamination import find_benchmark_items
from quarry.llm.url_rules import judge_urls


def site_fits(rule: str, host: str, path: str) -> bool:
    site, start = rule.split("/", 1)
    return (host == site or host.endswith("." + site)) and path.startswith("/" + start)


def pattern_fits(rule: str, address: str) -> bool:
    parts = {"^": r"(?:[^A-Za-z0-9]|\A|\Z)", "*": ".*"}
    return re.search("".join(parts.get(c, re.escape(c)) for c in rule), address, re.DOTALL) is not None


def test_thousands_of_url_rules_equal_trying_every_rule(spark):
    # Invented hosts, paths and rules from a few name parts, so that rules overlap often.
    draw = np.random.default_rng(3)
    parts = [f"{a}{b}" for a in ("shop", "news", "play", "ad", "q") for b in ("", "s", "x", "7", "-on")]

    def pick(n):
        return [parts[i] for i in draw.integers(0, len(parts), n)]

    rules = set()
    for i in range(3000):
        a, b, c, d = pick(4)
        rule = [f"{a}.{b}.org/", f"{a}.org/{b}/", f"org/{a}/{b}", f"^{a}^{b}", f"{a}*{b}^", f"/{a}/*/{b}.{c}", f"^{a}.{b}.*{c}{d}"][i % 7]
        rules.add((("block", "allow")[i % 2], rule))
    odd = [("block", None), (None, "x/"), ("perhaps", "org/"), ("block", "")]
    table = spark.createDataFrame([(*r, "x") for r in [*rules, *odd]], "action string, rule string, host string")
    urls = []
    for i in range(400):
        a, b, c, d = pick(4)
        urls.append(f"https://{a}.{b}.org/{c}/{i}/{d}" if i % 2 else f"http://{a.upper()}.org/{b}/{c}.{d}?{a}/{b}")
    urls += [None, "", "://", f"https://x.org/{'long/' * 20_000}shop", urls[0]]

    want = {}
    for i, url in enumerate(urls):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        sites = [(len(r), r, a) for a, r in rules if not re.search(r"[*^]", r) and site_fits(r, host, path)]
        patterns = [(len(r), r, a) for a, r in rules if re.search(r"[*^]", r) and pattern_fits(r, host + path)]
        best = max(sites) if sites else max(patterns, default=(0, None, "allow"))
        want[i] = (host, path, max(sites)[1] if sites else None, best[2], max(patterns)[1] if patterns else None)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, table).collect()}
    assert got == want
    assert sum(w[2] is not None for w in want.values()) > 50 and sum(w[4] is not None for w in want.values()) > 50
    assert judge_urls(pages.limit(0), table).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_benchmark_search_equals_comparing_all_pairs(spark, data_dir, name):
    docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir(name)}/benchmark.parquet").select("item_id", "text")

    def shingles(rows):
        found = defaultdict(set)
        for key, text in rows:
            words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").lower())
            found[key] |= {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        return found

    # Rows with one id count as one text; rows without an id are not reported.
    documents = {k: v for k, v in shingles(docs.collect()).items() if k is not None}
    benchmark = {k: v for k, v in shingles(items.collect()).items() if k is not None and v}
    want = {
        (d, i): len(held & wanted)
        for d, held in documents.items()
        for i, wanted in benchmark.items()
        if len(held & wanted) >= 0.8 * len(wanted) - 1e-9
    }
    got = {(r["doc_id"], r["item_id"]): r["shared"] for r in find_benchmark_items(docs, items).collect() if r["item_id"] is not None}
    assert got == want and want
