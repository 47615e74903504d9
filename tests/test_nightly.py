"""The nightly run of the access log keeps its figures right when nights are repeated."""

from __future__ import annotations

import uuid

from quarry.jobs import nightly, weblog_jobs
from quarry.plans import weblogs
from tests.compare import as_bag


def test_repeated_and_resumed_nights_double_nothing(spark, data_dir):
    db = f"nightly_{uuid.uuid4().hex[:8]}"
    log = weblog_jobs.access_log(spark, data_dir("sf0.001")).where("arrived_at < '2026-03-06'")
    days = nightly.arrival_days(log)
    assert len(days) == 4
    nightly.create_tables(spark, db)
    nightly.refresh_night(log, days[0], db)
    runs = nightly.refresh_all_nights(log, db).collect()
    assert {r["arrival_day"] for r in runs} == set(days)

    nightly.refresh_night(log, days[1], db)
    again = spark.table(f"{db}.traffic_history").select(*runs[0].__fields__).collect()
    assert as_bag(again) == as_bag(runs)
    latest = spark.table(f"{db}.daily_traffic").select("event_day", "lines", "product_hits", "clients").collect()
    assert as_bag(latest) == as_bag(weblogs.daily_unique_clients(log).collect())
