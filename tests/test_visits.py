"""Visits and product pairs against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from quarry.jobs import weblog_jobs
from quarry.operators.pairs import top_pairs
from quarry.operators.sessions import sessionize
from quarry.plans import weblogs
from quarry.plans.paths import common_visit_paths

GAP = 1800


def brute_sessions(events):
    """events: list of (key, ts, payload); returns {(key, start): [payloads]} split at gaps above GAP."""
    out = {}
    by_key = {}
    for key, ts, payload in events:
        by_key.setdefault(key, []).append((ts, payload))
    for key, items in by_key.items():
        items.sort(key=lambda x: x[0])
        start = prev = None
        for ts, payload in items:
            if prev is None or (ts - prev).total_seconds() > GAP:
                start = ts
                out[(key, start)] = []
            out[(key, start)].append((ts, payload))
            prev = ts
    return out


def test_sessionize_gap_rules(spark):
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    # Made-up events: an exact 1800 s gap joins, 1801 s splits, equal times never split,
    # and one busy key crosses many half-hour slots without a break.
    events = [("a", t0), ("a", t0 + dt.timedelta(seconds=1800)), ("a", t0 + dt.timedelta(seconds=3601)),
              ("a", t0 + dt.timedelta(seconds=3601)), ("b", t0)]
    events += [("hot", t0 + dt.timedelta(seconds=60 * i)) for i in range(400)]
    events += [("hot", t0 + dt.timedelta(seconds=60 * 399 + 1801))]
    df = spark.createDataFrame(events, "k string, ts timestamp")
    from pyspark.sql import functions as F

    got = {(r["k"], r["session_start"]): (r["session_end"], r["lines"])
           for r in sessionize(df, "k", "ts", GAP, {"lines": F.count(F.lit(1))}).collect()}
    want = {(k, s): (max(t for t, _ in v), len(v)) for (k, s), v in brute_sessions([(k, t, None) for k, t in events]).items()}
    assert got == want
    assert got[("a", t0)] == (t0 + dt.timedelta(seconds=1800), 2)
    assert sum(1 for k in got if k[0] == "hot") == 2


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample_lines(spark, data_dir, request):
    log = weblog_jobs.access_log(spark, data_dir(request.param))
    products = {r["line_id"]: r["product"] for r in weblogs.tokenize(log, keep=("line_id",)).collect()}
    lines = weblogs.client_lines(log).select("line_id", "ip", "event_time").collect()
    return log, [(r["ip"], r["event_time"], products.get(r["line_id"])) for r in lines]


def test_top_pairs_counts_again_where_rarer_items_can_win(spark):
    # Made-up memberships: frequent items never co-occur, so the top pairs involve rarer ones.
    rows = [(g, "common_a") for g in range(50)] + [(g, "common_b") for g in range(50, 100)]
    rows += [(g, f"rare_{g % 3}") for g in range(100, 130)] + [(g, f"rare_{(g + 1) % 3}") for g in range(100, 130)]
    rows += [(g, "rare_0") for g in range(100, 130)]
    df = spark.createDataFrame(rows, "g int, item string")
    groups = {}
    for g, item in rows:
        groups.setdefault(g, set()).add(item)
    counts = Counter()
    for items in groups.values():
        counts.update(itertools.combinations(sorted(items), 2))
    want = sorted(((a, b, n) for (a, b), n in counts.items()), key=lambda x: (-x[2], x[0], x[1]))[:3]
    got = [tuple(r) for r in top_pairs(df, ["g"], "item", n=3, start_candidates=2).collect()]
    assert got == want


def test_top_pairs_with_one_very_large_group(spark):
    # Made-up memberships: one group holds 1,500 items, and three pairs are also found elsewhere.
    rows = [(0, f"i{k:04}") for k in range(1500)]
    rows += [(g, i) for g in (1, 2) for i in ("i0007", "i0900")] + [(3, i) for i in ("i0001", "i0002", "i0003")]
    got = top_pairs(spark.createDataFrame(rows, "g int, item string"), ["g"], "item", n=5, start_candidates=4)
    assert [tuple(r) for r in got.collect()] == [
        ("i0007", "i0900", 3), ("i0001", "i0002", 2), ("i0001", "i0003", 2), ("i0002", "i0003", 2), ("i0000", "i0001", 1)
    ]
    # The best pair is found without forming the pairs of the large group.
    best = top_pairs(spark.createDataFrame(rows, "g int, item string"), ["g"], "item", n=1).collect()
    assert [tuple(r) for r in best] == [("i0007", "i0900", 3)]


def test_common_visit_paths_equal_brute_force(spark):
    dice = random.Random(11)
    # Log lines made up for this test: thirty visits over three pages, some within a second, and a file that is no page.
    walks = [[dice.choice(["/a", "/b", "/c?x=1"]) for _ in range(dice.randrange(1, 9))] for _ in range(30)]
    lines = []
    for n, pages in enumerate(walks):
        for step, page in enumerate(pages):
            at = f"02/Mar/2026:10:{step // 2:02d}:{step % 2:02d} +0000"
            lines.append(f'10.0.0.{n} - - [{at}] "GET {page} HTTP/1.1" 200 1')
        lines.append(f'10.0.0.{n} - - [02/Mar/2026:10:00:00 +0000] "GET /site.css HTTP/1.1" 200 1')
    log = spark.createDataFrame(list(enumerate(lines + lines[:20])), "line_id long, value string")
    expected = Counter()
    for pages in walks:
        clean = [page.split("?")[0] for page in pages]
        expected.update({tuple(clean[i:j]) for i in range(len(clean)) for j in range(i + 2, len(clean) + 1)})
    found = {tuple(r["path"]): (r["visits"], r["share"]) for r in common_visit_paths(log).collect()}
    assert found == {path: (n, n / 30) for path, n in expected.items() if n >= 2}
    assert common_visit_paths(log.limit(0)).count() == 0
