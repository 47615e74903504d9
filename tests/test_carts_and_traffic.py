"""Searches before carts, abandoned carts, busy address ranges and daily client summaries, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from quarry.functions.network import networks
from quarry.operators.latest import latest_value
from quarry.plans.carts import search_before_cart
from quarry.plans.traffic import busy_networks, clients_in_periods, daily_client_summaries, every_period

START = dt.datetime(2026, 3, 2)


def line(ip: str, hours: float, url: str) -> str:
    """A log line made up for these tests."""
    at = START + dt.timedelta(hours=hours)
    return f'{ip} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" 200 10'


@pytest.mark.parametrize("forward", [False, True])
def test_latest_value_equals_a_loop(spark, forward):
    dice = random.Random(5)
    rows = [
        (dice.choice("ab"), START + dt.timedelta(seconds=dice.randrange(400)), n, dice.choice([None, None, f"v{n}"]))
        for n in range(300)
    ]
    dice.shuffle(rows)
    events = spark.createDataFrame(rows, "k string, ts timestamp, id bigint, v string")
    got = {r["id"]: r["v"] for r in latest_value(events.repartition(5), "k", "ts", "id", "v", 60, forward).collect()}

    def expected(key, ts, number, value):
        sign = -1 if forward else 1
        known = [(sign * (t - START), n, v) for k, t, n, v in rows if k == key and v and sign * (t - ts) <= dt.timedelta(0)]
        return max(known)[2] if known else None

    # An event with a value of its own may meet a later one of the same instant only in the order of ids.
    want = {r[2]: expected(*r) for r in rows if r[3] is None}
    assert {n: got[n] for n in want} == want and len(got) == len(rows)


def test_networks_of_an_address():
    assert networks("10.1.2.3") == ["10.1.2.3/32", "10.1.2.0/24", "10.1.0.0/16", "10.0.0.0/8"]
    same = [networks(text) for text in ("2001:DB8::1", "2001:db8:0:0:0:0:0:1", "2001:0db8::0.0.0.1")]
    assert same[0] == same[1] == same[2]
    assert same[0][1] == "2001:0db8:0000:0000:0000:0000:0000:0000/64"
    assert [networks(text) for text in (None, "", "host.example", "10.01.2.3", "1.2.3", "fe80::1%eth0")] == [None] * 6
