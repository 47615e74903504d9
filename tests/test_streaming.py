"""Streaming jobs: restart safety and agreement with the batch results."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.plans import loans as P
from quarry.session import checkpoint_dir
from quarry.streaming import loans as SL


def run_dir(spark) -> str:
    return f"{checkpoint_dir(spark)}/test-streams/{uuid.uuid4().hex[:8]}"


def arrival_slices(log, n):
    lo, hi = log.agg(F.min(F.unix_micros("arrived_at")), F.max(F.unix_micros("arrived_at"))).first()
    width = (hi - lo) // n + 1
    part = F.floor((F.unix_micros("arrived_at") - F.lit(lo)) / F.lit(width))
    return [log.where(part == i) for i in range(n)]


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_loan_stream_survives_restarts(spark, data_dir):
    folder = data_dir("odd")
    small = spark.read.parquet(f"{folder}/small_loans.parquet")
    large = spark.read.parquet(f"{folder}/large_loans.parquet")
    root, db = run_dir(spark), f"live_{uuid.uuid4().hex[:8]}"

    def slices(df, n):
        part = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
        return [df.where(part == i) for i in range(n)]

    s_parts, l_parts = slices(small, 3), slices(large, 3)
    for i in range(3):
        s_parts[i].coalesce(1).write.mode("append").parquet(f"{root}/small")
        l_parts[i].coalesce(1).write.mode("append").parquet(f"{root}/large")
        SL.stream_load_loans(spark, f"{root}/small", f"{root}/large", db, f"{root}/ck", max_files_per_trigger=1)
    SL.stream_load_loans(spark, f"{root}/small", f"{root}/large", db, f"{root}/ck", max_files_per_trigger=1)
    got = spark.table(f"{db}.loan_data").select(*P.LOAN_COLUMNS).collect()
    want = P.loan_data(small, large).collect()
    assert bag(got) == bag(want)
